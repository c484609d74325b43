SELECT city, date, temp_mean_c, feels_like_category, weather_marketing_score,
    round(sum(round(weather_marketing_score * 100)) OVER recent / count(*) OVER recent) / 100
        AS rolling_3d_avg_score
FROM weather_daily
WINDOW recent AS (
    PARTITION BY city
    ORDER BY date, pipeline_run_date, weather_marketing_score, temp_mean_c, feels_like_category
    ROWS 2 PRECEDING
)
