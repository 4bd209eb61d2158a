SELECT
    * EXCLUDE (log_limit),
    exp(log_limit) AS limit_hours,
    ln(consumer_hours) - log_limit > 1e-9 AS is_major
FROM (
    SELECT
        *,
        avg(ln(consumer_hours)) OVER of_year + 2.5 * stddev_samp(ln(consumer_hours)) OVER of_year
            AS log_limit
    FROM (
        SELECT
            started_at::DATE AS local_date,
            count(*) AS interruptions,
            sum(consumers * (date_diff('microsecond', started_at, ended_at) / 3600e6))
                AS consumer_hours
        FROM felt_interruptions
        GROUP BY ALL
    )
    WINDOW of_year AS (PARTITION BY year(local_date))
)
