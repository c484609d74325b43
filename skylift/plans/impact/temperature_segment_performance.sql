SELECT *, {{cost_per_conversion}} AS cost_per_conversion,
    conversions / nullif(sum(conversions) OVER (PARTITION BY brand, channel), 0) AS conversion_share
FROM (
    SELECT brand, channel, coalesce(feels_like_category, 'Unknown') AS segment,
        count(DISTINCT (city, date)) AS market_days, {{measure_sums}}
    FROM ({{weather_campaign_join}})
    GROUP BY ALL
)
