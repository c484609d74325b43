WITH derived AS (
    SELECT city, pipeline_run_date, feels_like_category AS category, is_rainy_day AS flag,
        weather_marketing_score AS score, {{day_signals}}
    FROM weather_daily
)
SELECT city, count(*) AS stored_rows,
    count(*) FILTER (category <> feels_like_category) AS wrong_categories,
    count(*) FILTER (flag <> is_rainy_day) AS wrong_rain_flags,
    count(*) FILTER (score <> weather_marketing_score) AS wrong_scores,
    max(abs(score - weather_marketing_score)) AS largest_score_gap,
    max(pipeline_run_date) FILTER (
        (category, flag, score) <> (feels_like_category, is_rainy_day, weather_marketing_score)
    ) AS last_wrong_run
FROM derived
GROUP BY city
