WITH rates AS (
    SELECT brand, city, date, sum(conversions) / sum(clicks) AS y, unnest([0, 1, 2, 3]) AS lag_days
    FROM campaign_daily
    WHERE clicks > 0 AND conversions IS NOT NULL
    GROUP BY brand, city, date
),
measures AS (
    SELECT city, date, measure, x
    FROM ({{current_weather}})
    UNPIVOT (x FOR measure IN (temp_mean_c, total_precipitation_mm, weather_marketing_score))
)
SELECT brand, lag_days, measure, count(*) AS observations,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM rates r JOIN measures m ON m.city = r.city AND m.date = r.date - lag_days
GROUP BY ALL
