WITH shown AS (
    SELECT campaign_id, date, sum(spend) AS spend, sum(impressions) AS impressions,
        sum(clicks) AS clicks, sum(conversions) AS conversions
    FROM campaign_daily
    GROUP BY ALL
),
compared AS (
    SELECT w.brand, w.channel, w.date,
        CASE
            WHEN s.campaign_id IS NULL THEN 'new'
            WHEN w.spend IS DISTINCT FROM s.spend
                OR w.impressions IS DISTINCT FROM s.impressions
                OR w.clicks IS DISTINCT FROM s.clicks
                OR w.conversions IS DISTINCT FROM s.conversions THEN 'restated'
            ELSE 'unchanged'
        END AS kind,
        coalesce(w.spend, 0) - coalesce(s.spend, 0) AS spend,
        coalesce(w.conversions, 0) - coalesce(s.conversions, 0) AS conversions
    FROM ({{latest_updates}}) w
    LEFT JOIN shown s ON s.campaign_id = w.campaign_id AND s.date = w.date
)
SELECT brand, channel,
    count(*) FILTER (kind = 'new') AS new_keys,
    count(*) FILTER (kind = 'restated') AS restated_keys,
    count(*) FILTER (kind = 'unchanged') AS unchanged_keys,
    coalesce(sum(spend) FILTER (kind = 'restated'), 0)::DECIMAL(28, 2) AS spend_change,
    coalesce(sum(conversions) FILTER (kind = 'restated'), 0)::BIGINT AS conversions_change,
    min(date) FILTER (kind = 'restated') AS oldest_restated
FROM compared
GROUP BY ALL
