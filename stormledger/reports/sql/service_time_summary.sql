SELECT
    unnest(['prep', 'travel', 'work', 'total']) AS stage,
    count(*) AS occurrences,
    unnest([avg(prep_min), avg(travel_min), avg(work_min), avg(total_min)]) AS mean_min,
    unnest([median(prep_min), median(travel_min), median(work_min), median(total_min)])
        AS median_min,
    100 * unnest([sum(prep_min), sum(travel_min), sum(work_min), sum(total_min)])
        / nullif(sum(total_min), 0) AS share_pct
FROM occurrence_service_times
