SELECT
    row_number() OVER (ORDER BY consumers DESC, file_year, order_no)::INT AS rank_no,
    file_year, order_no, consumers, municipality_code, municipality_name
FROM interruption_severity
WHERE severity = 'Crítica'
QUALIFY rank_no <= 20
