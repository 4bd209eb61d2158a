WITH split AS (
    SELECT DISTINCT
        cause_text,
        string_split(cause_text, ' - ') AS levels,
        (SELECT characters FROM white_space) AS blanks
    FROM staged_interruptions
    WHERE cause_text IS NOT NULL
)
SELECT
    cause_text,
    trim(levels[1], blanks) AS origin,
    trim(levels[2], blanks) AS cause_type,
    trim(levels[3], blanks) AS cause_group,
    trim(levels[4], blanks) AS cause_detail
FROM split
UNION ALL
SELECT NULL, 'NAO IDENTIFICADA', NULL, NULL, NULL
