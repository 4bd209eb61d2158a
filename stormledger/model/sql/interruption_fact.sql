WITH kept AS (
    SELECT *, split_part(order_no, '_', 1) AS occurrence_no
    FROM staged_interruptions
    WHERE order_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_year, order_no
        ORDER BY started_at, set_code, cause_text, ended_at, consumers
    )
)
SELECT
    file_year,
    order_no,
    if(calls IS NULL, order_no, occurrence_no) || '_' || file_year AS occurrence_key,
    calls IS NOT NULL AS matched,
    kept.started_at, kept.ended_at, consumers, set_code, cause_text
FROM kept
LEFT JOIN first_calls USING (file_year, occurrence_no)
