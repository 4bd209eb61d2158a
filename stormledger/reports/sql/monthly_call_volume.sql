SELECT
    date_trunc('month', started_at)::DATE AS month_start,
    strftime(started_at, '%Y-%m') AS month_label,
    count(*) AS calls
FROM staged_calls
WHERE file_year BETWEEN 2021 AND 2025 AND started_at IS NOT NULL
GROUP BY ALL
