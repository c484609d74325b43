-- Weekly totals of the relation "campaigns" up to the day in "latest", with four-week baselines.
WITH weekly AS (
    SELECT brand, channel, ((as_of - date) // 7)::INT AS weeks_ago,
        sum(spend) AS spend, sum(conversions)::BIGINT AS conversions
    FROM campaigns, latest
    WHERE date <= as_of
    GROUP BY ALL
)
SELECT w.*,
    count(e.conversions)::INT AS baseline_weeks,
    sum(e.conversions) AS baseline_total,
    baseline_total / baseline_weeks AS baseline,
    (w.conversions * baseline_weeks - baseline_total) / nullif(baseline_total, 0) AS deviation
FROM weekly w
LEFT JOIN weekly e
    ON (e.brand, e.channel) = (w.brand, w.channel) AND e.weeks_ago - w.weeks_ago BETWEEN 1 AND 4
GROUP BY w.brand, w.channel, w.weeks_ago, w.spend, w.conversions
