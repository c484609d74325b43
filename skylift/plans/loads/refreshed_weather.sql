-- One row per city and day: the handed-over record, or else the current stored row.
WITH batch AS ({{latest_records}})
SELECT * FROM ({{current_weather}}) ANTI JOIN batch USING (city, date)
UNION ALL
SELECT * FROM batch
