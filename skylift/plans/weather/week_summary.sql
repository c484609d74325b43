-- The weekly summary of the relation "week". Sums in whole hundredths make the rounding exact.
WITH dominant AS (
    SELECT city, feels_like_category AS dominant_category
    FROM week
    GROUP BY city, feels_like_category
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, feels_like_category) = 1
)
SELECT city, min(date) AS week_start, max(date) AS week_end,
    round(sum(round(temp_mean_c * 100)) / (10 * count(*))) / 10 AS avg_temp_c,
    round(round(max(temp_max_c) * 100) / 10) / 10 AS peak_temp_c,
    round(sum(round(total_precipitation_mm * 100)) / 10) / 10 AS total_rain_mm,
    count(*) FILTER (is_rainy_day) AS rainy_days,
    round(sum(round(weather_marketing_score * 100)) / count(*)) / 100 AS avg_marketing_score,
    dominant_category
FROM week JOIN dominant USING (city)
GROUP BY city, dominant_category
