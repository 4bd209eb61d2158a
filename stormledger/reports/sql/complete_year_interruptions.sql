SELECT i.*, o.cause_group
FROM interruption_fact AS i
JOIN occurrence_fact AS o USING (occurrence_key)
WHERE year(i.started_at) BETWEEN 2021 AND 2025
