-- By brute force: every place against every station.
WITH distances AS (
    SELECT
        p.municipality_code,
        s.file_year,
        s.station_code,
        round_even(2 * 6371 * asin(sqrt(least(1,
            sin(radians(s.latitude - p.latitude) / 2) ** 2
            + cos(radians(p.latitude)) * cos(radians(s.latitude))
            * sin(radians(s.longitude - p.longitude) / 2) ** 2
        ))), 1)::DECIMAL(18, 1) AS distance_km
    FROM located_places AS p
    CROSS JOIN station_dimension AS s
)
SELECT
    municipality_code,
    file_year,
    row_number() OVER (
        PARTITION BY municipality_code, file_year ORDER BY distance_km, station_code
    )::INT AS rank_no,
    station_code,
    distance_km
FROM distances
QUALIFY rank_no <= 3
