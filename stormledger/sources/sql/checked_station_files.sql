WITH stripped AS (
    SELECT *, trim(line_text, (SELECT characters FROM white_space)) AS entry
    FROM station_lines
    WHERE line_no BETWEEN 1 AND 8
), entries AS (
    SELECT
        file_name,
        file_year,
        rtrim(split_part(entry, ';', 1), ':') AS label,
        substr(entry, strpos(entry, ';') + 1) AS text,
        CASE WHEN replace(text, ',', '.') SIMILAR TO (SELECT pattern FROM numeric_text)
             THEN TRY_CAST(replace(text, ',', '.') AS DOUBLE) END AS number
    FROM stripped
    WHERE contains(entry, ';')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, file_year, label)
), preambles AS (
    SELECT
        file_name,
        file_year,
        max(text) FILTER (label = 'CODIGO (WMO)') AS station_code,
        max(text) FILTER (label = 'ESTACAO') AS station_name,
        max(text) FILTER (label = 'UF') AS state,
        max(number) FILTER (label = 'LATITUDE' AND isfinite(number)) AS latitude,
        max(number) FILTER (label = 'LONGITUDE' AND isfinite(number)) AS longitude,
        max(number) FILTER (label = 'ALTITUDE' AND isfinite(number)) AS altitude,
        max(text) FILTER (label = 'DATA DE FUNDACAO') AS founded
    FROM entries
    GROUP BY ALL
), complete AS (
    SELECT *, 'ok' AS status FROM preambles WHERE COLUMNS(*) IS NOT NULL
), judged AS (
    SELECT
        file_name,
        file_year,
        CASE
            WHEN NOT contains(file_name, '_PE_') THEN 'other_state'
            WHEN (file_name, file_year) NOT IN (SELECT (file_name, file_year) FROM complete)
                THEN 'bad_preamble'
            WHEN (file_name, file_year) NOT IN (
                SELECT (file_name, file_year)
                FROM station_lines
                WHERE line_no = 9 AND rtrim(line_text, ';') = (SELECT header FROM standard_header)
            ) THEN 'bad_header'
            WHEN (file_name, file_year) NOT IN (
                SELECT (file_name, file_year) FROM measurement_lines WHERE is_usable
            ) THEN 'no_data'
            ELSE 'ok'
        END AS status
    FROM (SELECT DISTINCT file_name, file_year FROM station_lines)
)
SELECT * FROM judged LEFT JOIN complete USING (file_name, file_year, status)
