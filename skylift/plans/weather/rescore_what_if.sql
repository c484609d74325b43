WITH days AS (
    SELECT city, weather_marketing_score, temp_mean_c::DECIMAL(12, 2) AS t,
        least(10, greatest(0,
            greatest(0, 10 - greatest(18 - t, t - 28, 0) * 0.5)
            - least(5, total_precipitation_mm::DECIMAL(12, 2))
            - greatest(0, (coalesce(max_windspeed_kmh, 0)::DECIMAL(12, 2) - 20) * 0.05)
        )) AS score
    FROM ({{current_weather}})
),
cities AS (
    SELECT city, count(*) AS day_count,
        round(sum(round(weather_marketing_score * 100)) / day_count) / 100 AS stored_score,
        round((sum(score) * 10000)::HUGEINT / (100 * day_count)) / 100 AS new_score
    FROM days
    GROUP BY city
)
SELECT *,
    rank() OVER (ORDER BY stored_score DESC) AS stored_rank,
    rank() OVER (ORDER BY new_score DESC) AS new_rank
FROM cities
