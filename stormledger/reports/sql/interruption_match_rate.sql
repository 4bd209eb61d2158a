WITH staged AS (
    SELECT
        file_year,
        count(*) AS staged_rows,
        count(*) - count(order_no) AS without_order_no,
        count(order_no) - count(DISTINCT order_no) AS repeats_removed
    FROM staged_interruptions
    GROUP BY ALL
)
SELECT
    staged.*,
    count(order_no) AS interruptions,
    count(*) FILTER (fact.matched) AS matched,
    count(*) FILTER (NOT fact.matched) AS surrogates,
    count(DISTINCT occurrence_key) FILTER (fact.matched) AS matched_occurrences,
    (round(1000 * count(*) FILTER (fact.matched) / nullif(count(order_no), 0)) / 10)::DECIMAL(18, 1)
        AS match_pct
FROM staged
LEFT JOIN interruption_fact AS fact USING (file_year)
GROUP BY ALL
