WITH week AS (
    SELECT brand, channel, {{measure_sums}}, sum(conversions) / nullif(sum(clicks), 0) AS rate
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
    GROUP BY ALL
),
compared AS (
    SELECT *,
        (SELECT count(*) FROM week o WHERE o.brand = w.brand AND o.rate > w.rate) AS better,
        (
            SELECT sum(o.spend)::DOUBLE / nullif(sum(o.conversions), 0)
            FROM week o
            WHERE o.brand = w.brand AND o.channel <> w.channel AND o.spend IS NOT NULL
        ) AS peer_cost
    FROM week w
)
SELECT brand, channel, rate AS conversion_rate,
    if(rate IS NULL, NULL, better + 1)::INT AS rate_rank,
    {{cost_per_conversion}} AS cost_per_conversion,
    peer_cost,
    peer_cost / nullif(spend::DOUBLE / nullif(conversions, 0), 0) AS cost_multiple
FROM compared
