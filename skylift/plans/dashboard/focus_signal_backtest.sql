WITH weeks AS ({{stored_baselines}}),
picks AS (
    SELECT *
    FROM weeks
    WHERE weeks_ago >= 1 AND deviation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY brand, weeks_ago ORDER BY abs(deviation) DESC, channel
    ) = 1
)
SELECT p.brand, p.weeks_ago, p.channel, p.deviation,
    (n.conversions - p.baseline) / p.baseline AS next_deviation,
    p.deviation * next_deviation > 0 AS persisted
FROM picks p
LEFT JOIN weeks n
    ON n.brand = p.brand AND n.channel = p.channel AND n.weeks_ago = p.weeks_ago - 1
