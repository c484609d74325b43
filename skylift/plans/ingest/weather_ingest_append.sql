SELECT city, date, lat, lon, temp_max_c, temp_min_c, temp_mean_c, total_precipitation_mm,
    max_windspeed_kmh, mean_humidity_pct, feels_like_category, is_rainy_day,
    weather_marketing_score, end_date AS pipeline_run_date
FROM ({{run_records}})
WHERE NOT dry_run
