SELECT
    rain.*,
    count(occurrence_key) AS occurrences,
    count(*) FILTER (is_weather_caused) AS weather_occurrences
FROM municipality_daily_rain AS rain
LEFT JOIN settled_occurrences AS o
    ON o.municipality_code = rain.municipality_code AND started_at::DATE = local_date
WHERE local_date < DATE '2026-01-01'
GROUP BY ALL
