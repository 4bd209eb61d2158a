SELECT
    class_no,
    severity,
    count(file_year) AS events,
    coalesce(sum(consumers), 0)::BIGINT AS consumers,
    median(consumers::DOUBLE) AS median_consumers,
    100 * count(file_year) / nullif(sum(count(file_year)) OVER (), 0) AS events_pct
FROM (
    VALUES (1, 'Crítica'), (2, 'Alta'), (3, 'Moderada'),
           (4, 'Baixa'), (5, 'Sem impacto'), (6, 'Sem dado')
) AS classes(class_no, severity)
LEFT JOIN graded_interruptions USING (severity)
GROUP BY class_no, severity
