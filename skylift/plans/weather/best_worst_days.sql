WITH lined_up AS (
    SELECT *,
        count(*) OVER (PARTITION BY city) AS stored_rows,
        row_number() OVER (
            PARTITION BY city
            ORDER BY weather_marketing_score DESC, date, pipeline_run_date, temp_mean_c,
                feels_like_category, is_rainy_day
        ) AS place
    FROM weather_daily
)
SELECT city, date, temp_mean_c, feels_like_category, is_rainy_day, weather_marketing_score,
    if(place > 3, 'Worst', 'Best') AS day_type
FROM lined_up
WHERE place NOT BETWEEN 4 AND stored_rows - 3
