WITH labelled AS (
    SELECT
        duration_min,
        [nullif(trim(piece, ' '), '') FOR piece IN string_split(cause_text, ';')] AS levels,
        coalesce(levels[3] || ' / ' || levels[4], 'Não informada') AS specific_cause
    FROM timed_calls
    WHERE file_year BETWEEN 2021 AND 2025 AND duration_min >= 0
)
SELECT
    row_number() OVER (ORDER BY round(median(duration_min), 4) DESC, specific_cause)::INT AS rank_no,
    specific_cause,
    count(*) AS calls,
    median(duration_min) AS median_min
FROM labelled
GROUP BY specific_cause
HAVING count(*) >= 100
QUALIFY rank_no <= 8
