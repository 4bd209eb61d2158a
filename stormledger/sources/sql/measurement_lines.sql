SELECT
    *,
    string_split(line_text, ';') AS fields,
    CASE WHEN fields[1] SIMILAR TO '[0-9]{4}/[0-9]{2}/[0-9]{2}' AND fields[1] NOT LIKE '0000%'
         THEN try_strptime(fields[1], '%Y/%m/%d')::DATE END AS date_utc,
    coalesce(left(fields[2], 2) SIMILAR TO '[0-9]{2}' AND left(fields[2], 2) <= '23', false) AS has_hour,
    coalesce(has_hour AND date_utc <= DATE '2026-07-01', false) AS is_usable
FROM station_lines
WHERE line_no >= 10
