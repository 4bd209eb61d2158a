SELECT
    station_code,
    (date_utc + to_hours(left(hour_utc, 2)::INT - 3))::DATE AS local_date,
    TRY_CAST(sum(rain_mm) AS DECIMAL(18, 4)) AS rain_mm,
    count(rain_mm) AS rain_hours,
    max(gust_ms) AS gust_max_ms,
    count(gust_ms) AS gust_hours,
    max(temp_max_c) AS temp_max_c,
    min(temp_min_c) AS temp_min_c,
    count(temp_max_c) AS temp_hours
FROM staged_station_hours
WHERE local_date BETWEEN DATE '2021-01-01' AND DATE '2026-06-30'
GROUP BY ALL
