SELECT
    * EXCLUDE (place),
    if(occurrences >= 1000 AND place <= 20, place, NULL)::INT AS share_rank
FROM (
    SELECT
        municipality_code,
        municipality_name,
        count(*) AS occurrences,
        count(*) FILTER (is_weather_caused) AS weather_occurrences,
        (round(1000 * weather_occurrences / occurrences) / 10)::DECIMAL(18, 1) AS weather_pct,
        row_number() OVER (ORDER BY occurrences < 1000, weather_pct DESC, municipality_code) AS place
    FROM settled_occurrences
    JOIN municipality_dimension USING (municipality_code)
    WHERE municipality_code <> '0000000'
    GROUP BY municipality_code, municipality_name
    HAVING bool_or(is_weather_caused)
)
