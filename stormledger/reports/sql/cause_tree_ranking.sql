SELECT
    dataset,
    row_number() OVER (
        PARTITION BY dataset
        ORDER BY sum(events) DESC, origin, cause_type, cause_group, cause_detail
    )::INT AS rank_no,
    origin, cause_type, cause_group, cause_detail,
    concat_ws(' / ', origin, cause_type, cause_group, cause_detail) AS cause_path,
    sum(events)::BIGINT AS events,
    100 * sum(events) / sum(sum(events)) OVER (PARTITION BY dataset) AS share_pct
FROM cause_tree_monthly
GROUP BY dataset, origin, cause_type, cause_group, cause_detail
