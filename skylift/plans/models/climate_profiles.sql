-- All columns of city_climate_segments but the segment.
SELECT city, avg(temp_mean_c) AS avg_temp_c, avg(is_rainy_day::INT) AS rainy_share,
    avg(nullif(max_windspeed_kmh, 0)) AS avg_wind_kmh,
    avg(nullif(mean_humidity_pct, 0)) AS avg_humidity_pct
FROM ({{current_weather}})
GROUP BY city
HAVING avg_wind_kmh IS NOT NULL AND avg_humidity_pct IS NOT NULL
