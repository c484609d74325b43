WITH hours AS (
    SELECT * EXCLUDE (time)
    FROM ({{dated_readings}})
    QUALIFY received_at = max(received_at) OVER (PARTITION BY city, date)
)
SELECT * EXCLUDE (received_at, readings, location_order), DATE '2026-07-01' AS pipeline_run_date
FROM ({{scored_days}}) JOIN locations USING (city)
