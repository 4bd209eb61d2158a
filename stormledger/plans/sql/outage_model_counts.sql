SELECT 'municipality' AS table_name, count(*) AS row_count, 1::BIGINT AS fallback_rows
FROM municipality_dimension
UNION ALL SELECT 'cause', count(*), 1 FROM distinct_causes
UNION ALL SELECT 'network_set', count(*), 1 FROM network_set_dimension
UNION ALL SELECT 'occurrence', count(*), count(*) FILTER (is_surrogate) FROM occurrence_fact
UNION ALL SELECT 'interruption', count(*), count(*) FILTER (NOT matched) FROM interruption_fact
