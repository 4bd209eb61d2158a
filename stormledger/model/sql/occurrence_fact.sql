SELECT
    i.occurrence_key,
    i.file_year,
    NOT i.matched AS is_surrogate,
    coalesce(m.municipality_code, '0000000') AS municipality_code,
    coalesce(i.set_code, '0000000') AS set_code,
    s.origin, s.cause_type, s.cause_group, s.cause_detail,
    c.started_at, c.ended_at, c.prep_min, c.travel_min, c.work_min
FROM interruption_fact AS i
JOIN split_causes AS s ON s.cause_text IS NOT DISTINCT FROM i.cause_text
LEFT JOIN first_calls AS c ON i.matched AND i.occurrence_key = c.occurrence_no || '_' || c.file_year
LEFT JOIN municipality_dimension AS m ON m.municipality_code = c.municipality_code
QUALIFY 1 = row_number() OVER (PARTITION BY i.occurrence_key ORDER BY i.started_at, i.order_no)
