SELECT 'missing' AS panel, dataset || '.' || field_name AS label, missing_pct AS figure
FROM missing_value_profile
UNION ALL SELECT panel, label, events FROM overview_top_labels
UNION ALL SELECT 'duration_bands', band, calls FROM call_duration_bands
UNION ALL SELECT 'duration_by_cause', specific_cause, median_min FROM longest_call_causes
UNION ALL SELECT 'monthly_calls', month_label, calls FROM monthly_call_volume
UNION ALL
SELECT
    'stage_medians',
    unnest(['prep', 'travel', 'work']),
    unnest([median(prep_min), median(travel_min), median(work_min)])
FROM staged_calls
WHERE file_year BETWEEN 2021 AND 2025
