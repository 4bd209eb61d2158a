SELECT
    row_number() OVER (ORDER BY count(*) DESC, municipality_name, month_start)::INT AS rank_no,
    municipality_name,
    month_start,
    count(*) AS occurrences,
    avg(rain_mm) AS mean_rain_mm,
    avg(gust_max_ms) AS mean_gust_ms
FROM (SELECT *, date_trunc('month', local_date)::DATE AS month_start FROM weather_events)
JOIN municipality_dimension USING (municipality_code)
GROUP BY municipality_name, month_start
QUALIFY rank_no <= 30
