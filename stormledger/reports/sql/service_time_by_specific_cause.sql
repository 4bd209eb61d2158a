WITH summary AS (
    SELECT
        upper(cause_group) AS cause_group,
        upper(cause_detail) AS cause_detail,
        count(*) AS occurrences,
        avg(prep_min) AS mean_prep_min,
        avg(travel_min) AS mean_travel_min,
        avg(work_min) AS mean_work_min,
        avg(total_min) AS mean_total_min,
        quantile_cont(total_min, 0.5) AS p50_min,
        quantile_cont(total_min, 0.75) AS p75_min,
        quantile_cont(total_min, 0.9) AS p90_min
    FROM settled_occurrences
    WHERE total_min IS NOT NULL AND cause_detail IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 30
)
SELECT
    cause_group, cause_detail, occurrences,
    row_number() OVER (
        ORDER BY occurrences DESC, round(p50_min, 4) DESC, cause_group, cause_detail
    )::INT AS frequency_rank,
    * EXCLUDE (cause_group, cause_detail, occurrences)
FROM summary
