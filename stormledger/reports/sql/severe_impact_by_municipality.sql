SELECT
    municipality_code,
    municipality_name,
    count(*) AS events,
    coalesce(sum(consumers), 0)::BIGINT AS consumers,
    count(*) FILTER (severity IN ('Alta', 'Crítica')) AS severe_events,
    coalesce(sum(consumers) FILTER (severity IN ('Alta', 'Crítica')), 0)::BIGINT AS severe_consumers,
    100 * severe_events / events AS severe_pct,
    row_number() OVER (
        ORDER BY severe_consumers DESC, severe_events DESC, municipality_code
    )::INT AS rank_no
FROM interruption_severity
GROUP BY municipality_code, municipality_name
