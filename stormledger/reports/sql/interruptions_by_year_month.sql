SELECT
    year(started_at)::INT AS start_year,
    month(started_at)::INT AS month_no,
    count(*) AS interruptions
FROM interruption_fact
WHERE started_at IS NOT NULL
GROUP BY ALL
