SELECT city, count(*) AS day_count, avg(weather_marketing_score) AS avg_score,
    CASE WHEN day_count > 1 THEN regr_slope(weather_marketing_score, day(date)) END AS slope,
    CASE sign(round(slope, 10))
        WHEN 1 THEN 'improving' WHEN -1 THEN 'worsening' WHEN 0 THEN 'steady'
    END AS direction
FROM ({{current_weather}})
WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY city
