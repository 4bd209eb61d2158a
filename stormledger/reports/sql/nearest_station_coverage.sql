SELECT
    file_year,
    count(*) AS municipalities,
    median(distance_km::DOUBLE) AS median_km,
    max(distance_km) AS max_km,
    count(*) FILTER (distance_km > 50) AS beyond_50_km
FROM station_links
WHERE rank_no = 1
GROUP BY ALL
