-- The stored row that counts for each city and day.
SELECT *
FROM weather_daily
QUALIFY row_number() OVER (
    PARTITION BY city, date
    ORDER BY pipeline_run_date DESC, lat DESC, lon DESC, temp_max_c DESC NULLS LAST,
        temp_min_c DESC NULLS LAST, temp_mean_c DESC, total_precipitation_mm DESC,
        max_windspeed_kmh DESC NULLS LAST, mean_humidity_pct DESC NULLS LAST,
        feels_like_category DESC, is_rainy_day DESC, weather_marketing_score DESC
) = 1
