SELECT brand, channel,
    coalesce(sum(clicks) FILTER (is_rainy_day), 0)::BIGINT AS rainy_clicks,
    coalesce(sum(conversions) FILTER (is_rainy_day), 0)::BIGINT AS rainy_conversions,
    coalesce(sum(clicks) FILTER (NOT is_rainy_day), 0)::BIGINT AS dry_clicks,
    coalesce(sum(conversions) FILTER (NOT is_rainy_day), 0)::BIGINT AS dry_conversions,
    rainy_conversions / nullif(rainy_clicks, 0) AS rainy_rate,
    dry_conversions / nullif(dry_clicks, 0) AS dry_rate,
    rainy_rate / nullif(dry_rate, 0) AS rate_ratio
FROM campaign_daily JOIN ({{current_weather}}) USING (city, date)
WHERE clicks IS NOT NULL AND conversions IS NOT NULL
GROUP BY brand, channel
