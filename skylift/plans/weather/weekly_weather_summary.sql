WITH week AS (SELECT * FROM weather_daily WHERE date >= DATE '2026-06-23')
SELECT * FROM ({{week_summary}})
ORDER BY avg_marketing_score DESC, city
