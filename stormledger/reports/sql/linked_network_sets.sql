WITH RECURSIVE reports AS (
    SELECT DISTINCT set_code, file_year, nullif(order_no, '') AS order_no
    FROM staged_interruptions
    WHERE set_code <> '0000000'
), links AS (
    SELECT DISTINCT a.set_code, b.set_code AS partner
    FROM reports AS a
    JOIN reports AS b USING (file_year, order_no)
    WHERE a.set_code <> b.set_code
), reached AS (
    SELECT set_code, set_code AS other FROM reports
    UNION
    SELECT reached.set_code, partner FROM reached JOIN links ON links.set_code = other
)
SELECT
    set_code,
    min(other) AS group_code,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.set_code = reached.set_code) AS direct_links
FROM reached
GROUP BY set_code
