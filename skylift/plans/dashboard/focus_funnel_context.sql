WITH weeks AS (
    SELECT brand, channel, (DATE '2026-06-30' - date) // 7 AS k, {{measure_sums}}
    FROM campaign_daily SEMI JOIN ({{focus_signal}}) USING (brand, channel)
    WHERE date BETWEEN DATE '2026-05-27' AND DATE '2026-06-30'
    GROUP BY ALL
)
SELECT brand, channel,
    100 * (max(spend) FILTER (k = 0) / nullif(avg(spend) FILTER (k > 0), 0) - 1)
        AS spend_change_pct,
    100 * (max(impressions) FILTER (k = 0) / nullif(avg(impressions) FILTER (k > 0), 0) - 1)
        AS impressions_change_pct,
    100 * (max(clicks) FILTER (k = 0) / nullif(avg(clicks) FILTER (k > 0), 0) - 1)
        AS clicks_change_pct,
    100 * (max(conversions) FILTER (k = 0) / avg(conversions) FILTER (k > 0) - 1)
        AS conversions_change_pct,
    CASE
        WHEN round(abs(spend_change_pct), 11) <= 1 THEN 'flat'
        WHEN spend_change_pct > 0 THEN 'up' WHEN spend_change_pct < 0 THEN 'down'
    END AS spend_trend
FROM weeks
GROUP BY brand, channel
