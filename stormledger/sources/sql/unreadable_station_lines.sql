SELECT
    file_name, file_year, line_no, line_text,
    if(date_utc IS NULL, 'bad_date', 'bad_hour') AS reason
FROM measurement_lines
JOIN checked_station_files USING (file_name, file_year)
WHERE status IN ('ok', 'no_data') AND (date_utc IS NULL OR NOT has_hour)
