SELECT * FROM occurrence_fact ORDER BY occurrence_key LIMIT 10
