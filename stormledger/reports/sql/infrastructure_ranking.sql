WITH stripped AS (
    SELECT
        nullif(trim(substation, (SELECT characters FROM white_space)), '') AS substation,
        nullif(trim(feeder, (SELECT characters FROM white_space)), '') AS feeder,
        consumers,
        is_severe
    FROM graded_interruptions
), assets AS (
    SELECT 'pair' AS asset_level, * FROM stripped WHERE substation || feeder IS NOT NULL
    UNION ALL
    SELECT 'substation', * REPLACE (NULL AS feeder) FROM stripped WHERE substation IS NOT NULL
    UNION ALL
    SELECT 'feeder', * REPLACE (NULL AS substation) FROM stripped WHERE feeder IS NOT NULL
)
SELECT
    asset_level, substation, feeder,
    count(*) AS events,
    coalesce(sum(consumers), 0)::BIGINT AS consumers,
    count(*) FILTER (is_severe) AS severe_events,
    coalesce(sum(consumers) FILTER (is_severe), 0)::BIGINT AS severe_consumers,
    100 * severe_events / events AS severe_pct,
    median(consumers::DOUBLE) AS median_consumers,
    row_number() OVER (
        PARTITION BY asset_level
        ORDER BY severe_consumers DESC, severe_events DESC, substation, feeder
    )::INT AS rank_no
FROM assets
GROUP BY asset_level, substation, feeder
