SELECT
    row_number() OVER (ORDER BY count(*) DESC, set_name)::INT AS rank_no,
    set_name,
    count(*) AS occurrences
FROM settled_occurrences
JOIN network_set_dimension USING (set_code)
WHERE set_code <> '0000000'
GROUP BY set_name
QUALIFY rank_no <= 20
