-- A day's load is greatest at its midnight or as an interruption begins.
WITH moments AS (
    SELECT moment, count(*) FILTER (is_start) AS begun
    FROM (
        SELECT started_at AS moment, true AS is_start FROM felt_interruptions
        UNION ALL
        SELECT unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)), false
        FROM felt_interruptions
    )
    GROUP BY ALL
),
levels AS (
    SELECT moment, begun, sum(consumers)::BIGINT AS consumers_out
    FROM moments
    JOIN felt_interruptions ON started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT
    moment::DATE AS local_date,
    sum(begun)::BIGINT AS interruptions,
    first(moment ORDER BY consumers_out DESC, moment) AS peak_at,
    max(consumers_out) AS consumers_out
FROM levels
GROUP BY local_date
