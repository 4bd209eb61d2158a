SELECT *
FROM delivered_calls
WHERE agent_name ILIKE '%pernambuco%'
  AND (file_year <> 2026 OR started_at <= TIMESTAMP '2026-06-30 23:59:59')
