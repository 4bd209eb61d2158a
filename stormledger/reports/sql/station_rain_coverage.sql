SELECT
    station_code,
    year(local_date)::INT AS local_year,
    count(*) AS station_days,
    count(*) - count(rain_mm) AS unmeasured_days,
    100 * unmeasured_days / station_days AS unmeasured_pct
FROM daily_weather
GROUP BY station_code, local_year
