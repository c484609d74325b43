-- One scored record per usable weather response and day with a temperature.
WITH hours AS (SELECT * EXCLUDE (position, time) FROM ({{response_hours}}))
SELECT *, run_date AS pipeline_run_date FROM ({{scored_days}})
