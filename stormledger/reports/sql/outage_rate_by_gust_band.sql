WITH gusts AS (
    SELECT municipality_code, local_date, gust_max_ms
    FROM station_days_in_reach
    WHERE gust_max_ms IS NOT NULL AND local_date < DATE '2026-01-01'
    QUALIFY rank_no = min(rank_no) OVER (PARTITION BY municipality_code, local_date)
),
gust_days AS (
    SELECT
        gusts.*,
        count(occurrence_key) AS occurrences,
        count(*) FILTER (is_weather_caused) AS weather_occurrences
    FROM gusts
    LEFT JOIN settled_occurrences AS o
        ON o.municipality_code = gusts.municipality_code AND started_at::DATE = local_date
    GROUP BY ALL
)
SELECT
    CASE
        WHEN gust_max_ms <= 7.9 THEN 1
        WHEN gust_max_ms <= 10.7 THEN 2
        WHEN gust_max_ms <= 13.8 THEN 3
        WHEN gust_max_ms <= 17.1 THEN 4
        ELSE 5
    END AS band_no,
    count(*) AS municipality_days,
    sum(occurrences)::BIGINT AS occurrences,
    sum(weather_occurrences)::BIGINT AS weather_occurrences,
    sum(occurrences) / count(*) AS occurrences_per_day,
    sum(weather_occurrences) / count(*) AS weather_per_day
FROM gust_days
GROUP BY band_no
