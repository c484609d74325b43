SELECT run_id,
    row_number() OVER (
        PARTITION BY run_id ORDER BY location_order, city, date, response_id
    )::INT AS position,
    city, date, temp_mean_c, feels_like_category, is_rainy_day, weather_marketing_score,
    count(*) OVER (PARTITION BY run_id) AS total_records,
    count(is_stored) OVER (PARTITION BY run_id) AS already_stored
FROM ({{run_records}})
LEFT JOIN (SELECT DISTINCT city, date, true AS is_stored FROM weather_daily) USING (city, date)
WHERE NOT dry_run
QUALIFY position <= 3
