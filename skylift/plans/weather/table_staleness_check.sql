SELECT max(pipeline_run_date) AS latest_run_date,
    (DATE '2026-07-01' - latest_run_date)::INT AS days_behind,
    coalesce(days_behind > 0, true) AS is_stale
FROM weather_daily
