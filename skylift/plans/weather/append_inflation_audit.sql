WITH days AS (
    SELECT city, date, count(*) AS copies,
        count(DISTINCT (temp_mean_c, total_precipitation_mm, weather_marketing_score)) AS variants,
        sum(total_precipitation_mm) AS rain, count(*) FILTER (is_rainy_day) AS rainy
    FROM weather_daily
    GROUP BY ALL
)
SELECT city, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_days,
    max(copies) AS max_copies, count(*) FILTER (variants > 1) AS conflicting_days,
    sum(rain) AS stored_rain_mm, sum(total_precipitation_mm) AS current_rain_mm,
    sum(rainy)::BIGINT AS stored_rainy_days, count(*) FILTER (is_rainy_day) AS current_rainy_days
FROM days JOIN ({{current_weather}}) USING (city, date)
GROUP BY city
