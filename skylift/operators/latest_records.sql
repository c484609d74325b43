-- The valid handed-over record that counts for each city and day.
SELECT * EXCLUDE (record_id, load_id, problem)
FROM ({{conform_daily_records}})
WHERE problem IS NULL
QUALIFY row_number() OVER (
    PARTITION BY city, date ORDER BY pipeline_run_date DESC, record_id DESC
) = 1
