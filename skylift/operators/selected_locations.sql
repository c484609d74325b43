-- One row per run and location that its options select, with the run's date range.
SELECT r.run_id, r.dry_run, l.*,
    r.run_date - (coalesce(r.lookback_days, 7) - 1) AS start_date,
    r.run_date AS end_date
FROM ingest_runs r, locations l
WHERE coalesce(r.cities, '') = ''
    OR (r.run_id, l.city) IN (SELECT (run_id, name) FROM ({{requested_names}}))
