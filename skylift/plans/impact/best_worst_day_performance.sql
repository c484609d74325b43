SELECT brand, city,
    if(rank_best <= 3, 'Best', if(rank_worst <= 3, 'Worst', 'Other')) AS day_type,
    count(DISTINCT date) AS day_count,
    sum(spend)::DECIMAL(28, 2) AS spend,
    sum(clicks)::BIGINT AS clicks,
    sum(conversions)::BIGINT AS conversions,
    sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate
FROM campaign_daily JOIN ({{rank_days}}) USING (city, date)
GROUP BY ALL
