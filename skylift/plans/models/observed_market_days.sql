-- All columns of market_day_baseline but the fitted one.
SELECT brand, city, date, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
    is_rainy_day
FROM campaign_daily LEFT JOIN ({{current_weather}}) USING (city, date)
WHERE city IS NOT NULL AND clicks > 0 AND conversions IS NOT NULL
GROUP BY ALL
