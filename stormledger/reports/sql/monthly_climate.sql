SELECT
    month(local_date)::INT AS month_no,
    avg(temp_max_c) AS mean_temp_max_c,
    avg(temp_min_c) AS mean_temp_min_c,
    avg(rain_mm) AS mean_rain_mm,
    avg(gust_max_ms) AS mean_gust_ms,
    max(gust_max_ms) AS max_gust_ms,
    count(rain_mm) AS rain_measured_days,
    count(*) AS station_days
FROM daily_weather
WHERE year(local_date) BETWEEN 2021 AND 2025
GROUP BY ALL
