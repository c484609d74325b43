WITH weeks AS (
    SELECT brand, channel, weeks_ago, conversions::DOUBLE AS conversions,
        (spend * 100)::HUGEINT / nullif(conversions * 100, 0) AS cost_per_conversion
    FROM ({{stored_baselines}})
    WHERE weeks_ago <= 5
)
SELECT brand, channel, metric,
    max(amount) FILTER (weeks_ago = 0) AS current_value,
    (count(*) FILTER (weeks_ago > 0))::INT AS weeks_compared,
    max(amount) FILTER (weeks_ago > 0) AS earlier_high,
    current_value = max(amount) AS is_high
FROM weeks UNPIVOT (amount FOR metric IN (conversions, cost_per_conversion))
GROUP BY brand, channel, metric
HAVING current_value IS NOT NULL
