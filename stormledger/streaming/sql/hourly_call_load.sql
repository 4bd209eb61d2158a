SELECT
    municipality_code,
    date_trunc('hour', started_at) AS hour_start,
    count(*) AS calls,
    count(*) - count(ended_at) AS open_calls
FROM staged_calls
WHERE started_at IS NOT NULL
GROUP BY ALL
