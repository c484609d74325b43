WITH weeks AS (
    SELECT city, ((DATE '2026-06-30' - date) // 7)::INT AS weeks_ago, count(*) AS day_count,
        round(sum(round(temp_mean_c * 100)) / (10 * day_count)) / 10 AS avg_temp_c,
        round(sum(round(total_precipitation_mm * 100)) / 10) / 10 AS total_rain_mm,
        count(*) FILTER (is_rainy_day) AS rainy_days,
        round(sum(round(weather_marketing_score * 100)) / day_count) / 100 AS avg_marketing_score
    FROM ({{current_weather}})
    WHERE date <= DATE '2026-06-30'
    GROUP BY city, weeks_ago
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY weeks_ago ORDER BY avg_marketing_score DESC) AS market_rank
    FROM weeks
)
SELECT this.*, earlier.market_rank - this.market_rank AS places_gained
FROM ranked this
LEFT JOIN ranked earlier ON earlier.city = this.city AND earlier.weeks_ago = this.weeks_ago + 1
