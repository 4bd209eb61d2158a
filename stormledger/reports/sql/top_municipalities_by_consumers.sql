SELECT
    row_number() OVER (ORDER BY sum(consumers) DESC NULLS FIRST, municipality_name)::INT AS rank_no,
    municipality_name,
    count(DISTINCT occurrence_key) AS occurrences,
    sum(consumers)::BIGINT AS consumers
FROM settled_occurrences
JOIN interruption_fact USING (occurrence_key)
JOIN municipality_dimension USING (municipality_code)
WHERE municipality_code <> '0000000'
GROUP BY municipality_name
QUALIFY rank_no <= 20
