SELECT brand, channel, date + age AS as_of,
    (sum(spend) FILTER (age < 7))::DECIMAL(28, 2) AS spend_7d,
    (sum(impressions) FILTER (age < 7))::BIGINT AS impressions_7d,
    (sum(clicks) FILTER (age < 7))::BIGINT AS clicks_7d,
    (sum(conversions) FILTER (age < 7))::BIGINT AS conversions_7d,
    sum(spend)::DECIMAL(28, 2) AS spend_30d,
    sum(impressions)::BIGINT AS impressions_30d,
    sum(clicks)::BIGINT AS clicks_30d,
    sum(conversions)::BIGINT AS conversions_30d
FROM (SELECT *, unnest(range(30))::INT AS age FROM campaign_daily)
WHERE date + age <= DATE '2026-06-30'
GROUP BY ALL
