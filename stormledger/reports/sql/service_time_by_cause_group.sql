SELECT
    upper(cause_group) AS cause_group,
    count(*) AS occurrences,
    avg(total_min) AS mean_total_min,
    median(total_min) AS median_total_min,
    avg(prep_min) AS mean_prep_min,
    avg(travel_min) AS mean_travel_min,
    avg(work_min) AS mean_work_min
FROM settled_occurrences
WHERE total_min IS NOT NULL
GROUP BY 1
