WITH interrupted AS (
    SELECT DISTINCT file_year, split_part(order_no, '_', 1) AS occurrence_no, true AS is_interrupted
    FROM interruption_fact
),
populations AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY file_year) AS of_year,
        unnest(['all', if(is_interrupted, 'with_interruption', 'without_interruption')]) AS population
    FROM first_calls
    LEFT JOIN interrupted USING (file_year, occurrence_no)
)
SELECT
    file_year,
    population,
    count(*) AS occurrences,
    100 * count(*) / max(of_year) AS share_pct,
    median(prep_min) AS median_prep_min,
    median(travel_min) AS median_travel_min,
    median(work_min) AS median_work_min,
    median(prep_min + travel_min + work_min) AS median_total_min
FROM populations
GROUP BY ALL
