WITH impact AS (
    SELECT occurrence_key, count(*) AS interruptions, sum(consumers) AS consumers
    FROM interruption_fact
    GROUP BY ALL
),
cells AS (
    SELECT
        place_kind,
        CASE place_kind WHEN 'municipality' THEN municipality_code
                        WHEN 'network_set' THEN set_code END AS place_code,
        if(all_months, 0, month(started_at))::INT AS month_no,
        all_causes,
        if(all_causes, NULL, upper(cause_group)) AS cause,
        hour(started_at)::INT AS hour_no,
        count(*) OVER (PARTITION BY place_kind, place_code, month_no, all_causes, cause, hour_no)
            AS in_hour,
        is_weather_caused, interruptions, consumers, prep_min, travel_min, work_min, total_min
    FROM settled_occurrences
    JOIN impact USING (occurrence_key),
        (VALUES ('state'), ('municipality'), ('network_set')) AS places(place_kind),
        (VALUES (false), (true)) AS months(all_months),
        (VALUES (false), (true)) AS causes(all_causes)
)
SELECT
    place_kind, place_code, month_no, all_causes,
    cause AS cause_group,
    count(*) AS occurrences,
    count(*) FILTER (is_weather_caused) AS weather_occurrences,
    sum(interruptions)::BIGINT AS interruptions,
    sum(consumers)::BIGINT AS consumers,
    first(hour_no ORDER BY in_hour DESC, hour_no) AS peak_hour,
    median(prep_min) AS median_prep_min,
    median(travel_min) AS median_travel_min,
    median(work_min) AS median_work_min,
    median(total_min) AS median_total_min
FROM cells
GROUP BY ALL
