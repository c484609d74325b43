SELECT city, is_rainy_day, count(*) AS day_count,
    round(sum(round(temp_mean_c * 100)) / (10 * day_count)) / 10 AS avg_temp_c,
    round(sum(round(total_precipitation_mm * 100)) / (10 * day_count)) / 10 AS avg_rain_mm,
    round(sum(round(weather_marketing_score * 100)) / day_count) / 100 AS avg_marketing_score
FROM weather_daily
GROUP BY city, is_rainy_day
