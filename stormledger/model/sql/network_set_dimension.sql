SELECT set_code, set_name, set_consumers AS total_consumers
FROM staged_interruptions
WHERE set_code <> '0000000'
QUALIFY 1 = row_number() OVER (
    PARTITION BY set_code
    ORDER BY started_at DESC NULLS FIRST, set_name DESC NULLS LAST, set_consumers DESC NULLS LAST
)
UNION ALL
SELECT '0000000', 'Não identificado', NULL
