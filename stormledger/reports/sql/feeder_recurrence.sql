WITH spans AS (
    SELECT DISTINCT
        trim(substation, (SELECT characters FROM white_space)) AS substation,
        trim(feeder, (SELECT characters FROM white_space)) AS feeder,
        epoch_us(started_at) AS from_us,
        epoch_us(ended_at) AS to_us
    FROM staged_interruptions
    WHERE ended_at >= started_at
), flagged AS (
    SELECT *, coalesce(from_us > max(to_us) OVER earlier, true) AS opens
    FROM spans
    WHERE substation <> '' AND feeder <> ''
    WINDOW earlier AS (
        PARTITION BY substation, feeder ORDER BY from_us, to_us
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY substation, feeder ORDER BY from_us) AS episode
    FROM flagged
), episodes AS (
    SELECT
        substation,
        feeder,
        (max(to_us) - min(from_us)) / 60e6 AS minutes,
        (min(from_us) - lag(max(to_us)) OVER (PARTITION BY substation, feeder ORDER BY episode))
            / 60e6 AS gap
    FROM numbered
    GROUP BY substation, feeder, episode
)
SELECT
    substation,
    feeder,
    count(*) AS episodes,
    sum(minutes) AS outage_min,
    max(minutes) AS longest_min,
    median(gap) AS median_gap_min
FROM episodes
GROUP BY ALL
