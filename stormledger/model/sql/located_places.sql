SELECT codigo_ibge AS municipality_code, latitude, longitude
FROM municipality_points
WHERE isfinite(latitude) AND isfinite(longitude)
