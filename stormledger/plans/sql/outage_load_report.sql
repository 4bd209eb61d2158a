WITH delivered AS (
    SELECT 'calls' AS dataset, file_year, agent_name, started_at FROM delivered_calls
    UNION ALL
    SELECT 'interruptions', file_year, agent_name, started_at FROM delivered_interruptions
), flagged AS (
    SELECT
        *,
        agent_name ILIKE '%pernambuco%' AS is_ours,
        file_year = 2026
            AND (started_at IS NULL OR started_at > TIMESTAMP '2026-06-30 23:59:59') AS is_cut
    FROM delivered
)
SELECT
    dataset,
    file_year,
    count(*) AS rows_read,
    count(*) FILTER (is_ours) AS rows_of_agent,
    count(*) FILTER (is_ours AND is_cut) AS rows_cut,
    rows_of_agent - rows_cut AS rows_staged,
    coalesce(string_agg(DISTINCT agent_name, '|' ORDER BY agent_name) FILTER (is_ours), '')
        AS agent_names
FROM flagged
GROUP BY dataset, file_year
