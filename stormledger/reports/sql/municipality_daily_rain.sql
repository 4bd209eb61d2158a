SELECT municipality_code, local_date, station_code, rank_no, rain_mm, gust_max_ms
FROM station_days_in_reach
WHERE rain_mm IS NOT NULL
QUALIFY rank_no = min(rank_no) OVER (PARTITION BY municipality_code, local_date)
