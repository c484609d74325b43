WITH week AS (SELECT * FROM ({{refreshed_weather}}) WHERE date >= DATE '2026-06-27')
SELECT * FROM ({{week_summary}})
