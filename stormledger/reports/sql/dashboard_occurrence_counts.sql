SELECT municipality_name, set_name, count(*) AS occurrences
FROM occurrence_fact
JOIN municipality_dimension USING (municipality_code)
JOIN network_set_dimension USING (set_code)
GROUP BY ALL
