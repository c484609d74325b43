WITH weeks AS (
    SELECT brand, channel, date >= DATE '2026-06-24' AS is_current,
        sum(spend)::DOUBLE AS spend, sum(impressions)::DOUBLE AS impressions,
        sum(clicks)::DOUBLE AS clicks, sum(conversions)::DOUBLE AS conversions,
        sum(spend)::DOUBLE / nullif(sum(conversions), 0) AS cost_per_conversion
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-06-17' AND DATE '2026-06-30'
    GROUP BY ALL
)
SELECT brand, channel, metric,
    max(amount) FILTER (is_current) AS current_value,
    max(amount) FILTER (NOT is_current) AS prior_value,
    100 * (current_value - prior_value) / nullif(prior_value, 0) AS change_pct,
    CASE
        WHEN round(abs(change_pct), 11) <= 1 THEN 'flat'
        WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down'
    END AS trend
FROM weeks UNPIVOT INCLUDE NULLS (
    amount FOR metric IN (spend, impressions, clicks, conversions, cost_per_conversion)
)
GROUP BY brand, channel, metric
