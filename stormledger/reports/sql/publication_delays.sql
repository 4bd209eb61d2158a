SELECT
    dataset,
    file_year,
    count(*) AS dated_rows,
    quantile_cont(delay_days, 0.5) AS median_days,
    quantile_cont(delay_days, 0.99) AS p99_days,
    max(delay_days)::INTEGER AS longest_days,
    100 * count(*) FILTER (delay_days > 60) / count(*) AS late_pct
FROM (
    SELECT 'calls' AS dataset, file_year, published_on - started_at::DATE AS delay_days
    FROM staged_calls
    UNION ALL
    SELECT 'interruptions', file_year, published_on - started_at::DATE
    FROM staged_interruptions
)
WHERE delay_days IS NOT NULL
GROUP BY ALL
