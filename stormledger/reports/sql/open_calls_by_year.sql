SELECT file_year, municipality_code, count(*) AS calls, count(*) - count(ended_at) AS open_calls
FROM staged_calls
GROUP BY ALL
