SELECT
    cause_group,
    count(*) FILTER (month(started_at) = 10) AS october_interruptions,
    count(*) FILTER (month(started_at) = 3) AS march_interruptions
FROM complete_year_interruptions
WHERE month(started_at) IN (3, 10)
GROUP BY ALL
