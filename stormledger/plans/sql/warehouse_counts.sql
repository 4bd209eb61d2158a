SELECT table_name, row_count FROM outage_model_counts
UNION ALL SELECT table_name, row_count FROM weather_model_counts
UNION ALL SELECT 'staging_calls', count(*) FROM staged_calls
UNION ALL SELECT 'staging_interruptions', count(*) FROM staged_interruptions
UNION ALL SELECT 'staging_stations', count(*) FROM checked_station_files WHERE status = 'ok'
UNION ALL SELECT 'staging_station_hours', count(*) FROM staged_station_hours
