SELECT
    CASE
        WHEN rain_mm <= 0 THEN 1
        WHEN rain_mm <= 5 THEN 2
        WHEN rain_mm <= 25 THEN 3
        WHEN rain_mm <= 50 THEN 4
        ELSE 5
    END AS band_no,
    count(*) AS municipality_days,
    sum(occurrences)::BIGINT AS occurrences,
    sum(weather_occurrences)::BIGINT AS weather_occurrences,
    sum(occurrences) / count(*) AS occurrences_per_day,
    sum(weather_occurrences) / count(*) AS weather_per_day
FROM rain_days
GROUP BY band_no
