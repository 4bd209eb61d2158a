SELECT
    upper(cause_group) AS cause_group,
    count(*) AS occurrences,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(18, 2) AS share_pct
FROM settled_occurrences
GROUP BY 1
