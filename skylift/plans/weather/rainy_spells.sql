WITH rainy AS (SELECT * FROM ({{current_weather}}) WHERE is_rainy_day),
starts AS (
    SELECT city, date
    FROM rainy r
    WHERE NOT EXISTS (SELECT 1 FROM rainy e WHERE e.city = r.city AND e.date = r.date - 1)
)
SELECT r.city, s.date AS start_date, max(r.date) AS end_date, count(*)::INT AS day_count,
    sum(total_precipitation_mm) AS total_rain_mm, avg(weather_marketing_score) AS avg_score
FROM rainy r ASOF JOIN starts s ON r.city = s.city AND r.date >= s.date
GROUP BY r.city, s.date
