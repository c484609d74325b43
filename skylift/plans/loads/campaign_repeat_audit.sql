WITH stored AS (
    SELECT brand, channel, count(*) AS n, {{measure_sums}} FROM campaign_daily GROUP BY ALL
),
once AS (
    SELECT brand, channel, count(*) AS n, {{measure_sums}}
    FROM (SELECT DISTINCT * FROM campaign_daily)
    GROUP BY ALL
)
SELECT brand, channel, s.n AS stored_rows, s.n - o.n AS repeated_rows,
    (s.spend - o.spend)::DECIMAL(28, 2) AS repeated_spend,
    s.conversions - o.conversions AS repeated_conversions,
    100 * repeated_conversions / nullif(o.conversions, 0) AS overstated_pct
FROM stored s JOIN once o USING (brand, channel)
