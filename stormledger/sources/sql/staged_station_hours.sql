WITH typed AS (
    SELECT
        *,
        [
            CASE WHEN field SIMILAR TO ' *[-+]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *'
                 THEN TRY_CAST(replace(field, ',', '.') AS DECIMAL(18, 4)) END
            FOR field IN fields
        ] AS measures
    FROM measurement_lines
    JOIN checked_station_files USING (file_name, file_year)
    WHERE is_usable AND status = 'ok'
)
SELECT
    file_name, file_year, line_no, station_code, date_utc,
    fields[2] AS hour_utc,
    measures[3] AS rain_mm,
    measures[4] AS pressure_mb,
    measures[5] AS pressure_max_mb,
    measures[6] AS pressure_min_mb,
    measures[7] AS radiation_kj_m2,
    measures[8] AS temp_c,
    measures[9] AS dew_c,
    measures[10] AS temp_max_c,
    measures[11] AS temp_min_c,
    measures[12] AS dew_max_c,
    measures[13] AS dew_min_c,
    measures[14] AS humidity_max_pct,
    measures[15] AS humidity_min_pct,
    measures[16] AS humidity_pct,
    measures[17] AS wind_direction_deg,
    measures[18] AS gust_ms,
    measures[19] AS wind_speed_ms
FROM typed
