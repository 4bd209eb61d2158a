SELECT
    row_number() OVER (ORDER BY count(*) DESC, municipality_name)::INT AS rank_no,
    municipality_name,
    count(*) AS occurrences
FROM settled_occurrences
JOIN municipality_dimension USING (municipality_code)
WHERE municipality_code <> '0000000'
GROUP BY municipality_name
QUALIFY rank_no <= 20
