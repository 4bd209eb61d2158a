WITH judged AS (
    SELECT
        year(started_at)::INT AS year_no,
        (
            SELECT min(links.distance_km) FROM station_links AS links
            WHERE links.municipality_code = events.municipality_code
              AND links.file_year = year(events.started_at)
        ) AS nearest_km,
        found.station_code IS NOT NULL AS is_matched,
        found.rain_mm
    FROM settled_occurrences AS events
    LEFT JOIN occurrence_day_weather AS found USING (occurrence_key)
    WHERE is_weather_caused AND events.municipality_code <> '0000000'
)
SELECT
    year_no,
    count(*) AS occurrences,
    count(*) FILTER (nearest_km IS NULL) AS no_link,
    count(*) FILTER (nearest_km > 50) AS too_far,
    count(*) FILTER (nearest_km <= 50 AND NOT is_matched) AS no_report,
    count(*) FILTER (is_matched) AS matched,
    count(*) FILTER (is_matched AND rain_mm IS NULL) AS matched_without_rain,
    100 * matched / occurrences AS match_pct
FROM judged
GROUP BY year_no
