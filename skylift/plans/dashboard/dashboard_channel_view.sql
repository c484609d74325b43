WITH this_week AS (
    SELECT brand, channel, {{measure_sums}}
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
    GROUP BY ALL
),
prior_week AS (
    SELECT brand, channel, sum(conversions) AS earlier
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-06-17' AND DATE '2026-06-23'
    GROUP BY ALL
)
SELECT brand, channel, spend, impressions, clicks, conversions,
    {{cost_per_conversion}} AS cost_per_conversion,
    100 * (conversions - earlier) / nullif(earlier, 0) AS change_pct,
    CASE
        WHEN change_pct > 1 THEN 'up' WHEN change_pct < -1 THEN 'down'
        WHEN change_pct IS NOT NULL THEN 'flat'
    END AS trend,
    last_synced_at, coalesce(status, 'unknown') AS status
FROM this_week
LEFT JOIN prior_week USING (brand, channel)
FULL JOIN ({{sync_states}}) USING (brand, channel)
