SELECT
    population,
    month(started_at)::INT AS month_no,
    count(*) AS interruptions,
    sum(consumers)::BIGINT AS consumers
FROM (
    SELECT 'all_years' AS population, * FROM interruption_fact WHERE started_at IS NOT NULL
    UNION ALL
    SELECT 'complete_years', * FROM interruption_fact WHERE year(started_at) BETWEEN 2021 AND 2025
)
GROUP BY ALL
