SELECT *, date_diff('microsecond', started_at, ended_at) / 60e6 AS duration_min FROM staged_calls
