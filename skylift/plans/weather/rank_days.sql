SELECT city, date, weather_marketing_score,
    row_number() OVER (PARTITION BY city ORDER BY weather_marketing_score DESC, date) AS rank_best,
    count(*) OVER (PARTITION BY city) + 1 - rank_best AS rank_worst
FROM ({{current_weather}})
