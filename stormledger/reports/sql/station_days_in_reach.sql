SELECT municipality_code, rank_no, distance_km, weather.*
FROM station_links AS link
JOIN daily_weather AS weather
    ON weather.station_code = link.station_code AND year(local_date) = file_year
WHERE distance_km <= 50
