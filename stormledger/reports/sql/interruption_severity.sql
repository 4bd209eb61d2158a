SELECT
    i.file_year, order_no, consumers, severity, c.municipality_code,
    coalesce(nullif(municipality_name, ''), 'Município não identificado') AS municipality_name
FROM graded_interruptions AS i
LEFT JOIN first_calls AS c
    ON c.file_year = i.file_year AND c.occurrence_no = nullif(string_split(order_no, '_')[1], '')
LEFT JOIN municipality_dimension AS m ON m.municipality_code = c.municipality_code
