WITH fits AS (
    SELECT
        municipality_code,
        count(*) AS observed_days,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
    FROM (SELECT municipality_code, rain_mm::DOUBLE AS x, occurrences AS y FROM rain_days)
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(slope) < 1e-9, 0, slope) AS slope,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
    if(abs(correlation) < 1e-9, 0, correlation) AS correlation
)
FROM fits
