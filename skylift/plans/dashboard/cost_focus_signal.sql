WITH weeks AS (
    SELECT brand, channel, weeks_ago,
        (spend * 100)::HUGEINT / nullif(conversions * 100, 0) AS amount
    FROM ({{stored_baselines}})
    WHERE weeks_ago <= 5
),
channels AS (
    SELECT brand, channel,
        max(amount) FILTER (weeks_ago = 0) AS cost_per_conversion,
        avg(amount) FILTER (weeks_ago BETWEEN 1 AND 4) AS baseline,
        (cost_per_conversion - baseline) / nullif(baseline, 0) AS deviation,
        cost_per_conversion = max(amount) AS is_six_week_high
    FROM weeks
    GROUP BY brand, channel
)
SELECT *
FROM channels
WHERE deviation IS NOT NULL AND round(baseline, 12) <> 0
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY round(abs(deviation), 12) DESC, channel) = 1
