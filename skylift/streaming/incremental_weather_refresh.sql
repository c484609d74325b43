WITH newest AS (
    SELECT city, date, lat, lon, temp_max_c, temp_min_c, temp_mean_c, total_precipitation_mm,
        max_windspeed_kmh, mean_humidity_pct, feels_like_category, is_rainy_day,
        weather_marketing_score, pipeline_run_date
    FROM ({{response_records}}) JOIN locations USING (city)
    QUALIFY row_number() OVER (
        PARTITION BY city, date ORDER BY run_date DESC, fetched_at DESC, response_id DESC
    ) = 1
)
SELECT * FROM weather_daily ANTI JOIN newest USING (city, date)
UNION ALL
SELECT * FROM newest
