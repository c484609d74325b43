WITH versions AS (
    SELECT DISTINCT ON (city, date, pipeline_run_date) *
    FROM weather_daily
    ORDER BY ALL DESC NULLS LAST
)
SELECT v.city, (v.pipeline_run_date - v.date)::INT AS age_days, count(*) AS compared,
    avg(abs(v.temp_mean_c - f.temp_mean_c)) AS mean_temp_change,
    avg(abs(v.weather_marketing_score - f.weather_marketing_score)) AS mean_score_change,
    count(*) FILTER (v.is_rainy_day <> f.is_rainy_day) AS rain_flag_flips,
    count(*) FILTER (v.feels_like_category <> f.feels_like_category) AS category_flips
FROM versions v JOIN ({{current_weather}}) f USING (city, date)
WHERE v.pipeline_run_date < f.pipeline_run_date
GROUP BY ALL
