SELECT
    'event_days' AS population,
    count(*) AS observations,
    avg(rain_mm) AS mean_rain_mm,
    avg(gust_max_ms) AS mean_gust_ms
FROM weather_events
UNION ALL
SELECT 'all_days', count(*), avg(rain_mm), avg(gust_max_ms)
FROM daily_weather
WHERE local_date < DATE '2026-01-01'
