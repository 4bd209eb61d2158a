WITH limits AS (
    SELECT quantile_cont(consumers, [0.5, 0.75, 0.95]) AS limits
    FROM staged_interruptions
    WHERE consumers > 0
)
SELECT
    * REPLACE (if(consumers < 0, NULL, consumers) AS consumers),
    CASE
        WHEN consumers IS NULL OR consumers < 0 THEN 'Sem dado'
        WHEN consumers = 0 THEN 'Sem impacto'
        WHEN consumers <= limits[1] + 1e-6 THEN 'Baixa'
        WHEN consumers <= limits[2] + 1e-6 THEN 'Moderada'
        WHEN consumers <= limits[3] + 1e-6 THEN 'Alta'
        ELSE 'Crítica'
    END AS severity,
    severity IN ('Alta', 'Crítica') AS is_severe
FROM (SELECT *, (SELECT limits FROM limits) AS limits FROM staged_interruptions)
