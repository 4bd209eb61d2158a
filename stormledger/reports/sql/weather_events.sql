SELECT *
FROM occurrence_day_weather
WHERE occurrence_key IN (SELECT occurrence_key FROM settled_occurrences WHERE is_weather_caused)
