SELECT city, max(pipeline_run_date) AS latest_run_date, max(date) AS latest_date,
    (DATE '2026-06-30' - latest_run_date)::INT AS days_behind,
    CASE
        WHEN count(location_order) = 0 THEN 'retired'
        WHEN days_behind IS NULL THEN 'never_loaded'
        WHEN days_behind > 0 THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM weather_daily FULL JOIN locations USING (city)
GROUP BY city
