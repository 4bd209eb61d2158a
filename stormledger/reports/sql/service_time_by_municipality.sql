SELECT
    * EXCLUDE (place),
    if(occurrences >= 30 AND place <= 20, place, NULL)::INT AS slow_rank
FROM (
    SELECT
        municipality_code,
        municipality_name,
        count(*) AS occurrences,
        median(prep_min) AS median_prep_min,
        median(travel_min) AS median_travel_min,
        median(work_min) AS median_work_min,
        median(prep_min + travel_min + work_min) AS median_total_min,
        avg(prep_min + travel_min + work_min) AS mean_total_min,
        row_number() OVER (
            ORDER BY occurrences < 30, round(median_total_min, 4) DESC NULLS FIRST, municipality_code
        ) AS place
    FROM occurrence_fact
    JOIN municipality_dimension USING (municipality_code)
    WHERE municipality_code <> '0000000'
    GROUP BY municipality_code, municipality_name
)
