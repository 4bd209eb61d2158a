SELECT occurrence_key, municipality_code, local_date, station_code, distance_km, rain_mm, gust_max_ms
FROM occurrence_fact
JOIN station_days_in_reach USING (municipality_code)
WHERE municipality_code <> '0000000' AND local_date = started_at::DATE AND rain_mm IS NOT NULL
QUALIFY rank_no = min(rank_no) OVER (PARTITION BY occurrence_key)
