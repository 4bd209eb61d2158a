SELECT
    *,
    prep_min + travel_min + work_min AS total_min,
    coalesce(regexp_matches(upper(cause_detail), 'VENTO|DESCARGA ATMOSF|INUNDA|VEGETA'), false)
        AS is_weather_caused
FROM occurrence_fact
WHERE started_at < TIMESTAMP '2026-01-01'
