-- The values that each channel's percentiles are taken from.
SELECT brand, channel, list(spend::DOUBLE / conversions) AS costs
FROM campaign_daily
WHERE spend IS NOT NULL AND conversions > 0
GROUP BY ALL
