-- All columns of conversion_rate_model but the prediction.
WITH days AS (
    SELECT brand, channel, city, date,
        sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
    FROM campaign_daily JOIN ({{current_weather}}) USING (city, date)
    WHERE clicks > 0 AND conversions IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT brand, channel, sum(conversions) / sum(clicks) AS baseline_rate
    FROM days
    WHERE day(date) % 5 > 0
    GROUP BY ALL
)
SELECT * FROM days JOIN baselines USING (brand, channel) WHERE day(date) % 5 = 0
