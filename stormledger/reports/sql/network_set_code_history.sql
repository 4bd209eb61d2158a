SELECT
    set_name,
    set_code,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen,
    count(*) AS row_count,
    lag(set_code) OVER in_turn AS previous_code,
    lag(max(started_at)) OVER in_turn < min(started_at) AS is_handover
FROM staged_interruptions
WHERE set_name IS NOT NULL AND set_code IS NOT NULL AND started_at IS NOT NULL
GROUP BY set_name, set_code
WINDOW in_turn AS (PARTITION BY set_name ORDER BY min(started_at), set_code)
