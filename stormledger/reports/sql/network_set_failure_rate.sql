SELECT
    set_code, set_name, total_consumers,
    count(*) AS occurrences,
    (round(10000 * count(*) / nullif(total_consumers, 0)) / 10)::DECIMAL(18, 1)
        AS per_1000_consumers,
    median(prep_min + travel_min + work_min) AS median_total_min
FROM occurrence_fact
JOIN network_set_dimension USING (set_code)
WHERE municipality_code <> '0000000'
GROUP BY set_code, set_name, total_consumers
HAVING count(*) >= 30
