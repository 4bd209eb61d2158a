WITH peaks AS (
    SELECT *
    FROM cause_seasonal_index
    QUALIFY seasonal_index >= max(seasonal_index) OVER (PARTITION BY dataset, rank_no) - 1e-9
)
SELECT
    dataset, rank_no, cause_path,
    month_no AS peak_month,
    string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month_no]
        AS peak_month_name,
    seasonal_index,
    events
FROM peaks
JOIN cause_tree_ranking USING (dataset, rank_no, cause_path)
QUALIFY month_no = min(month_no) OVER (PARTITION BY dataset, rank_no)
