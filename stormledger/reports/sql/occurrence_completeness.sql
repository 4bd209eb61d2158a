SELECT
    population,
    count(occurrence_key) AS occurrences,
    count(occurrence_key) FILTER (is_surrogate) AS surrogates,
    count(occurrence_key) FILTER (municipality_code = '0000000') AS no_municipality,
    count(occurrence_key) FILTER (set_code = '0000000') AS no_set,
    count(occurrence_key) FILTER (prep_min IS NULL) AS no_prep,
    count(occurrence_key) FILTER (travel_min IS NULL) AS no_travel,
    count(occurrence_key) FILTER (work_min IS NULL) AS no_work,
    count(occurrence_key) FILTER (started_at IS NULL OR ended_at IS NULL) AS no_start_or_end
FROM (VALUES ('before_2026'), ('all')) AS populations(population)
LEFT JOIN occurrence_fact ON population = 'all' OR started_at < TIMESTAMP '2026-01-01'
GROUP BY ALL
