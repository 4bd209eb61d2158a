SELECT
    cause_group,
    count(*) AS interruptions,
    (round(10 * sum(consumers) / count(consumers)) / 10)::DECIMAL(18, 1) AS mean_consumers
FROM complete_year_interruptions
GROUP BY ALL
