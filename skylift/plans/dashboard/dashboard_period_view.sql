WITH periods AS (SELECT * FROM ({{requested_periods}}) WHERE period_start <= period_end),
totals AS (SELECT * EXCLUDE (brand, period_start, period_end) FROM ({{brand_period_summary}})),
weeks AS (
    SELECT request_id, channel,
        sum(conversions) FILTER (date > period_end - 7) AS latest,
        sum(conversions) FILTER (date <= period_end - 7) AS earlier
    FROM periods JOIN campaign_daily USING (brand)
    WHERE date BETWEEN period_end - 13 AND period_end
    GROUP BY ALL
)
SELECT request_id, channel, brand, period_start, period_end,
    spend, impressions, clicks, conversions, cost_per_conversion,
    100 * (latest - earlier) / nullif(earlier, 0) AS change_pct,
    CASE
        WHEN change_pct > 1 THEN 'up' WHEN change_pct < -1 THEN 'down'
        WHEN change_pct IS NOT NULL THEN 'flat'
    END AS trend,
    last_synced_at, coalesce(status, 'unknown') AS status
FROM totals
FULL JOIN ({{states_when_viewed}}) USING (request_id, channel)
JOIN periods USING (request_id)
LEFT JOIN weeks USING (request_id, channel)
