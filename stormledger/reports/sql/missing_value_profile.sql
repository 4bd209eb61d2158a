WITH fields AS (
    SELECT
        'calls' AS dataset,
        file_year,
        unnest(['started_at', 'ended_at', 'channel', 'municipality_code',
                'prep_min', 'travel_min', 'work_min', 'duration']) AS field_name,
        unnest([started_at::TEXT, ended_at::TEXT, channel, municipality_code,
                prep_min::TEXT, travel_min::TEXT, work_min::TEXT, duration_min::TEXT]) AS text
    FROM timed_calls
    UNION ALL
    SELECT
        'interruptions',
        file_year,
        unnest(['started_at', 'ended_at', 'cause_text', 'consumers', 'substation', 'feeder']),
        unnest([started_at::TEXT, ended_at::TEXT, cause_text, consumers::TEXT, substation, feeder])
    FROM staged_interruptions
)
SELECT
    dataset,
    field_name,
    count(*) AS row_count,
    count(*) FILTER (coalesce(text, '') SIMILAR TO ' *') AS missing,
    100 * missing / row_count AS missing_pct
FROM fields
WHERE file_year BETWEEN 2021 AND 2025
GROUP BY dataset, field_name
