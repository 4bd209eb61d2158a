WITH staged AS (
    SELECT
        'calls' AS dataset, file_year, set_code, started_at, ended_at,
        occurrence_no AS row_key, occurrence_no
    FROM staged_calls
    UNION ALL
    SELECT
        'interruptions', file_year, set_code, started_at, ended_at,
        order_no, string_split(order_no, '_')[1]
    FROM staged_interruptions
), compared AS (
    SELECT
        *,
        count(DISTINCT set_code) OVER (PARTITION BY dataset, file_year, row_key) AS set_codes,
        count(DISTINCT dataset) OVER (PARTITION BY file_year, occurrence_no) AS datasets
    FROM staged
)
SELECT
    dataset,
    file_year,
    count(*) AS row_count,
    count(*) FILTER (row_key IS NULL) AS null_key,
    count(row_key) - count(DISTINCT row_key) AS repeated_key,
    count(row_key) FILTER (set_codes > 1) AS several_sets,
    count(*) FILTER (ended_at < started_at) AS end_before_start,
    count(*) FILTER (year(started_at) <> file_year) AS outside_file_year,
    count(row_key) FILTER (datasets = 1) AS no_counterpart
FROM compared
GROUP BY ALL
