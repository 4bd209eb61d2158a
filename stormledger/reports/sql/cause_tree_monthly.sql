SELECT
    dataset,
    year(started_at)::INT AS start_year,
    month(started_at)::INT AS month_no,
    coalesce(nullif(trim(levels[1], ' '), ''), 'Não informado') AS origin,
    coalesce(nullif(trim(levels[2], ' '), ''), 'Não informado') AS cause_type,
    coalesce(nullif(trim(levels[3], ' '), ''), 'Não informado') AS cause_group,
    coalesce(nullif(trim(levels[4], ' '), ''), 'Não informado') AS cause_detail,
    count(*) AS events
FROM (
    SELECT 'calls' AS dataset, file_year, started_at, string_split(cause_text, ';') AS levels
    FROM staged_calls
    UNION ALL
    SELECT 'interruptions', file_year, started_at, string_split(cause_text, ' - ')
    FROM staged_interruptions
)
WHERE file_year BETWEEN 2021 AND 2025 AND year(started_at) BETWEEN 2021 AND 2025
GROUP BY ALL
