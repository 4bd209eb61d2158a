WITH causes AS (
    SELECT
        file_year,
        [nullif(trim(piece, ' '), '') FOR piece IN string_split(cause_text, ' - ')] AS levels
    FROM staged_interruptions
), labels AS (
    SELECT file_year, 'origins' AS panel, coalesce(levels[1], 'Não informado') AS label FROM causes
    UNION ALL
    SELECT file_year, 'specific_causes', coalesce(levels[3] || ' / ' || levels[4], 'Não informado')
    FROM causes
    UNION ALL
    SELECT file_year, 'channels', coalesce(nullif(trim(channel, ' '), ''), 'Não informado')
    FROM staged_calls
    UNION ALL
    SELECT
        file_year,
        'municipalities',
        coalesce(nullif(trim(municipality_name, ' '), ''), 'Município não identificado')
    FROM staged_calls
    LEFT JOIN municipality_dimension USING (municipality_code)
)
SELECT
    panel,
    row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INT AS rank_no,
    label,
    count(*) AS events
FROM labels
WHERE file_year BETWEEN 2021 AND 2025
GROUP BY panel, label
QUALIFY rank_no <= if(panel = 'municipalities', 10, 8)
