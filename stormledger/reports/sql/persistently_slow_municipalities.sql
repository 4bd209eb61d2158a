WITH months AS (
    SELECT DISTINCT
        municipality_code,
        12 * year(started_at) + month(started_at) AS month_no,
        median(total_min) OVER (PARTITION BY municipality_code, month_no)
            - median(total_min) OVER (PARTITION BY month_no) > 1e-6 AS is_slow
    FROM settled_occurrences
    WHERE total_min IS NOT NULL
), runs AS (
    SELECT
        *,
        month_no - rank() OVER (PARTITION BY municipality_code, is_slow ORDER BY month_no) AS run
    FROM months
)
SELECT
    municipality_code,
    count(*) AS active_months,
    count(*) FILTER (is_slow) AS slow_months,
    100 * slow_months / active_months AS slow_pct,
    max(if(is_slow, run_length, 0)) AS longest_slow_run
FROM (SELECT *, count(*) OVER (PARTITION BY municipality_code, is_slow, run) AS run_length FROM runs)
WHERE municipality_code <> '0000000'
GROUP BY municipality_code
