SELECT 'station' AS table_name, count(*) AS row_count, count(DISTINCT station_code) AS stations
FROM station_dimension
UNION ALL SELECT 'daily_weather', count(*), count(DISTINCT station_code) FROM daily_weather
UNION ALL SELECT 'municipality_station', count(*), count(DISTINCT station_code) FROM station_links
