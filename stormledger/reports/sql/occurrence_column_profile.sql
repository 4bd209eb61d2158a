SELECT
    unnest(range(1, 15))::INT AS ordinal_no,
    unnest(['occurrence_key', 'file_year', 'is_surrogate', 'municipality_code', 'set_code',
            'origin', 'cause_type', 'cause_group', 'cause_detail', 'started_at', 'ended_at',
            'prep_min', 'travel_min', 'work_min']) AS column_name,
    unnest(['string', 'int', 'boolean', 'string', 'string',
            'string', 'string', 'string', 'string', 'timestamp_ntz', 'timestamp_ntz',
            'double', 'double', 'double']) AS column_type,
    counts[1] AS row_count,
    unnest(counts) AS filled,
    100 * (counts[1] - unnest(counts)) / nullif(counts[1], 0) AS missing_pct
FROM (SELECT list_value(*COLUMNS(*)) AS counts FROM (SELECT count(COLUMNS(*)) FROM occurrence_fact))
