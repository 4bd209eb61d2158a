WITH calendar AS (
    SELECT
        station_code,
        unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM daily_weather
    GROUP BY station_code
), missing AS (
    SELECT
        *,
        local_date - row_number() OVER (PARTITION BY station_code ORDER BY local_date)::INT AS run
    FROM calendar
    LEFT JOIN daily_weather USING (station_code, local_date)
    WHERE rain_mm IS NULL
)
SELECT
    station_code,
    min(local_date) AS first_day,
    max(local_date) AS last_day,
    count(*) AS missing_days,
    count(*) FILTER (rain_hours IS NULL) AS days_without_row
FROM missing
GROUP BY station_code, run
