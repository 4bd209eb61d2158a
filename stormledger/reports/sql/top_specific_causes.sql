SELECT
    row_number() OVER (ORDER BY occurrences DESC, cause_group, cause_detail)::INT AS rank_no,
    *,
    (round(10000 * occurrences / sum(occurrences) OVER ()) / 100)::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT
        upper(cause_group) AS cause_group,
        upper(cause_detail) AS cause_detail,
        count(*) AS occurrences
    FROM settled_occurrences
    WHERE cause_detail IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY rank_no <= 20
