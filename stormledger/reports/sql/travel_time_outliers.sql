WITH trips AS (
    SELECT
        municipality_code,
        travel_min,
        quantile_cont(travel_min, 0.25) OVER () AS q1,
        quantile_cont(travel_min, 0.75) OVER () AS q3,
        q3 + 1.5 * (q3 - q1) AS limit_min
    FROM staged_calls
    WHERE municipality_code IS NOT NULL AND travel_min > 0
)
SELECT
    municipality_code,
    coalesce(nullif(max(municipality_name), ''), 'Município sem nome') AS municipality_name,
    count(*) AS calls,
    median(travel_min) AS median_travel_min,
    max(travel_min) AS max_travel_min,
    count(*) FILTER (travel_min > limit_min + 1e-6) AS outliers,
    100 * outliers / calls AS outlier_pct,
    limit_min
FROM trips
LEFT JOIN municipality_dimension USING (municipality_code)
GROUP BY municipality_code, limit_min
HAVING count(*) >= 30
