SELECT
    station_code, file_year, station_name, latitude, longitude, altitude,
    count(*) OVER (PARTITION BY station_code, file_year) AS file_count
FROM checked_station_files
WHERE status = 'ok'
QUALIFY file_name = max(file_name) OVER (PARTITION BY station_code, file_year)
