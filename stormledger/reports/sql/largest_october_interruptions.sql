SELECT
    row_number() OVER (ORDER BY consumers DESC, file_year, order_no)::INT AS rank_no,
    file_year, order_no, consumers,
    year(started_at)::INT AS start_year,
    cause_group
FROM complete_year_interruptions
WHERE month(started_at) = 10 AND consumers IS NOT NULL
QUALIFY rank_no <= 20
