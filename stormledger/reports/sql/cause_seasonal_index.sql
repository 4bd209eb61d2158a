WITH months AS (
    SELECT
        dataset, rank_no, cause_path, start_year,
        month_no AS event_month,
        12 * m.events / sum(m.events) OVER (PARTITION BY dataset, rank_no, start_year) AS share
    FROM cause_tree_monthly AS m
    JOIN cause_tree_ranking USING (dataset, origin, cause_type, cause_group, cause_detail)
    WHERE rank_no <= 6
)
SELECT
    dataset, rank_no, month_no, cause_path,
    sum(if(event_month = month_no, share, 0)) / count(DISTINCT start_year) AS seasonal_index
FROM (SELECT *, unnest(range(1, 13))::INT AS month_no FROM months)
GROUP BY ALL
