SELECT
    CASE
        WHEN rain_mm <= 0 THEN 1
        WHEN rain_mm <= 5 THEN 2
        WHEN rain_mm <= 25 THEN 3
        WHEN rain_mm <= 50 THEN 4
        ELSE 5
    END AS band_no,
    count(*) AS occurrences,
    median(prep_min) AS median_prep_min,
    median(travel_min) AS median_travel_min,
    median(work_min) AS median_work_min,
    median(prep_min + travel_min + work_min) AS median_total_min,
    avg(prep_min + travel_min + work_min) AS mean_total_min
FROM occurrence_day_rain
JOIN occurrence_fact USING (occurrence_key)
WHERE prep_min IS NOT NULL
GROUP BY ALL
