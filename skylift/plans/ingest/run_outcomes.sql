WITH selections AS (SELECT run_id, count(*) AS n FROM ({{selected_locations}}) GROUP BY run_id),
deliveries AS (SELECT run_id, count(DISTINCT city) AS n FROM ({{run_records}}) GROUP BY run_id),
ends AS (SELECT run_id, max(fetched_at) AS finished_at FROM weather_responses GROUP BY run_id)
SELECT run_id,
    coalesce(selections.n, 0) AS selected,
    coalesce(deliveries.n, 0) AS delivered,
    selected - delivered AS skipped,
    CASE
        WHEN selected = 0 THEN 'no_cities'
        WHEN delivered = 0 THEN 'no_records'
        WHEN dry_run THEN 'dry_run'
        ELSE 'success'
    END AS outcome,
    finished_at,
    delivered = 0 OR finished_at > scheduled_at + INTERVAL 30 MINUTE AS alert
FROM ingest_runs
LEFT JOIN selections USING (run_id)
LEFT JOIN deliveries USING (run_id)
LEFT JOIN ends USING (run_id)
