SELECT month(started_at)::INT AS month_no, count(*) AS occurrences
FROM settled_occurrences
WHERE is_weather_caused AND municipality_code <> '0000000'
GROUP BY ALL
