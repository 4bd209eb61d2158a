SELECT
    set_code,
    file_year,
    count(*) AS interruptions,
    sum(consumers)::BIGINT AS consumers,
    sum(consumers * (date_diff('microsecond', started_at, ended_at) / 3600e6)) AS consumer_hours,
    total_consumers,
    if(total_consumers > 0, sum(consumers) / total_consumers, NULL) AS interruptions_per_consumer,
    if(total_consumers > 0, consumer_hours / total_consumers, NULL) AS hours_per_consumer
FROM interruption_fact
JOIN network_set_dimension USING (set_code)
WHERE set_code <> '0000000' AND consumers >= 0 AND ended_at >= started_at
GROUP BY set_code, file_year, total_consumers
