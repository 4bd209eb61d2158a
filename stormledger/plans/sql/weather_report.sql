SELECT
    count(*) AS station_days,
    count(*) - count(rain_mm) AS unmeasured_days,
    100 * unmeasured_days / nullif(station_days, 0) AS unmeasured_pct
FROM daily_weather
