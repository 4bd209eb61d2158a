WITH slotted AS (
    SELECT *, hour_utc[:2]::INT AS hour_no, date_utc + to_hours(hour_no) AS slot
    FROM staged_station_hours
),
hours AS (
    SELECT
        *,
        count(DISTINCT rain_mm) OVER (PARTITION BY station_code, file_year, slot) AS rain_values,
        avg((radiation_kj_m2::DECIMAL(30, 4) * 10000)::HUGEINT)
            OVER (PARTITION BY station_code, file_year, hour_no) AS brightness,
        coalesce(
            rain_mm, pressure_mb, pressure_max_mb, pressure_min_mb, radiation_kj_m2, temp_c, dew_c,
            temp_max_c, temp_min_c, dew_max_c, dew_min_c, humidity_max_pct, humidity_min_pct,
            humidity_pct, wind_direction_deg, gust_ms, wind_speed_ms
        ) IS NULL AS is_empty
    FROM slotted
)
SELECT
    station_code,
    file_year,
    count(*) AS hour_rows,
    count(*) - count(DISTINCT slot) AS repeated_rows,
    count(DISTINCT slot) FILTER (rain_values > 1) AS conflicting_slots,
    date_diff('hour', min(slot), max(slot)) + 1 - count(DISTINCT slot) AS absent_slots,
    count(*) FILTER (is_empty) AS empty_rows,
    first(hour_no ORDER BY brightness DESC, hour_no) FILTER (brightness IS NOT NULL)
        AS solar_peak_hour
FROM hours
GROUP BY ALL
