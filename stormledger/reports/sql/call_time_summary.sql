WITH measured AS (
    SELECT
        unnest(['prep', 'travel', 'work', 'duration']) AS stage,
        unnest([prep_min, travel_min, work_min, duration_min]) AS minutes
    FROM timed_calls
)
SELECT
    stage,
    count(minutes) AS measured,
    avg(minutes) AS mean_min,
    stddev_samp(minutes) AS stddev_min,
    min(minutes) AS least_min,
    quantile_cont(minutes, 0.25) AS q1_min,
    median(minutes) AS median_min,
    quantile_cont(minutes, 0.75) AS q3_min,
    max(minutes) AS greatest_min
FROM (VALUES ('prep'), ('travel'), ('work'), ('duration')) AS stages(stage)
LEFT JOIN measured USING (stage)
GROUP BY ALL
