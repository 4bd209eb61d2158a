SELECT
    CASE
        WHEN duration_min < 30 THEN 1
        WHEN duration_min < 120 THEN 2
        WHEN duration_min < 360 THEN 3
        WHEN duration_min < 1440 THEN 4
        ELSE 5
    END AS band_no,
    ['Até 30 min', '30 min a 2 h', '2 h a 6 h', '6 h a 24 h', '24 h ou mais'][band_no] AS band,
    count(*) AS calls
FROM timed_calls
WHERE file_year BETWEEN 2021 AND 2025 AND duration_min >= 0
GROUP BY band_no
