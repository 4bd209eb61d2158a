SELECT
    file_year,
    occurrence_no,
    count(*) OVER (PARTITION BY file_year, occurrence_no) AS calls,
    started_at, ended_at, municipality_code, prep_min, travel_min, work_min
FROM staged_calls
WHERE occurrence_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY file_year, occurrence_no
    ORDER BY started_at, ended_at, municipality_code, prep_min, travel_min, work_min
)
