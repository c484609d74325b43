-- The four campaign measures, added up.
sum(spend)::DECIMAL(28, 2) AS spend, sum(impressions)::BIGINT AS impressions,
sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
