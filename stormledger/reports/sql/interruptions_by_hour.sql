SELECT hour(started_at)::INT AS hour_no, count(*) AS interruptions
FROM interruption_fact
GROUP BY ALL
