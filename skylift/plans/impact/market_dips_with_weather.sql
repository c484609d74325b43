WITH markets AS (
    SELECT brand, city,
        (sum(conversions) FILTER (date >= DATE '2026-06-24'))::BIGINT AS conversions,
        (sum(conversions) FILTER (date < DATE '2026-06-24'))::BIGINT AS prior_conversions
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-06-17' AND DATE '2026-06-30' AND city IS NOT NULL
    GROUP BY ALL
),
scores AS (
    SELECT city,
        avg(weather_marketing_score) FILTER (date >= DATE '2026-06-24') AS avg_score,
        avg(weather_marketing_score) FILTER (date < DATE '2026-06-24') AS prior_avg_score
    FROM ({{current_weather}})
    WHERE date BETWEEN DATE '2026-06-17' AND DATE '2026-06-30'
    GROUP BY city
)
SELECT *, 100 * (conversions - prior_conversions) / prior_conversions AS change_pct,
    round(avg_score - prior_avg_score, 9) < 0 AS weather_worse
FROM markets LEFT JOIN scores USING (city)
WHERE 100 * conversions < 99 * prior_conversions
