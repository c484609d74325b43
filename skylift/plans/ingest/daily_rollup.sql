WITH hours AS (SELECT * EXCLUDE (time, received_at) FROM ({{dated_readings}}))
SELECT * FROM ({{day_measures}})
