-- Category, rain flag and score of a day's measures.
CASE
    WHEN temp_mean_c >= 32 THEN 'Hot'
    WHEN temp_mean_c >= 25 THEN 'Warm'
    WHEN temp_mean_c >= 15 THEN 'Mild'
    ELSE 'Cold'
END AS feels_like_category,
total_precipitation_mm > 2 AS is_rainy_day,
printf('%.2f', least(10, greatest(0,
    greatest(0, 10 - abs(temp_mean_c - 23) * 0.5)
    - least(5, total_precipitation_mm)
    - greatest(0, (coalesce(max_windspeed_kmh, 0) - 20) * 0.05)
)))::DOUBLE AS weather_marketing_score
