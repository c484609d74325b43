-- The counts that approx_active_markets estimates.
WITH dated AS (
    SELECT *, (DATE '2026-06-30' - date) // 7 AS weeks_ago
    FROM campaign_daily
    WHERE date <= DATE '2026-06-30'
)
SELECT brand, weeks_ago, count(*) AS row_count, count(DISTINCT city) AS markets,
    (
        SELECT count(DISTINCT city)
        FROM dated e
        WHERE e.brand = w.brand AND e.weeks_ago - w.weeks_ago BETWEEN 1 AND 4
    ) AS baseline_markets
FROM dated w
GROUP BY brand, weeks_ago
