SELECT * FROM weather_daily
UNION ALL
SELECT * EXCLUDE (record_id, load_id, problem)
FROM ({{conform_daily_records}})
QUALIFY count(problem) OVER (PARTITION BY load_id) = 0
