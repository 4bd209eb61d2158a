SELECT
    occurrence_key, municipality_name, prep_min, travel_min, work_min,
    prep_min + travel_min + work_min AS total_min
FROM occurrence_fact
JOIN municipality_dimension USING (municipality_code)
WHERE prep_min IS NOT NULL
