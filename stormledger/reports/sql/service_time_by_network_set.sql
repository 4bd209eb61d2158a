SELECT * EXCLUDE (place), if(place <= 20, place, NULL)::INT AS slow_rank
FROM (
    SELECT
        set_code,
        set_name,
        count(*) AS occurrences,
        median(prep_min) AS median_prep_min,
        median(travel_min) AS median_travel_min,
        median(work_min) AS median_work_min,
        median(prep_min + travel_min + work_min) AS median_total_min,
        avg(prep_min + travel_min + work_min) AS mean_total_min,
        row_number() OVER (ORDER BY round(median_total_min, 4) DESC NULLS FIRST, set_code) AS place
    FROM occurrence_fact
    JOIN network_set_dimension USING (set_code)
    WHERE prep_min IS NOT NULL
    GROUP BY set_code, set_name
    HAVING count(*) >= 30
)
