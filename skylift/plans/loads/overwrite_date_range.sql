WITH batch AS ({{latest_records}})
SELECT * FROM weather_daily ANTI JOIN batch USING (date)
UNION ALL
SELECT * FROM batch
