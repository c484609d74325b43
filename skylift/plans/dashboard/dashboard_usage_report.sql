WITH warnings AS (
    SELECT request_id, bool_or(status = 'disconnected') AS broken, bool_or(status = 'stale') AS stale
    FROM ({{states_when_viewed}})
    GROUP BY request_id
)
SELECT brand, ((DATE '2026-06-30' - viewed_on) // 7)::INT AS weeks_ago,
    count(*) AS views,
    count(DISTINCT viewed_on)::INT AS active_days,
    count(*) FILTER (coalesce(range_tab, '7d') NOT IN ('30d', 'custom')) AS views_7d,
    count(*) FILTER (range_tab = '30d') AS views_30d,
    count(*) FILTER (range_tab = 'custom') AS views_custom,
    count(*) FILTER (broken IS NULL) AS unchecked_views,
    count(*) FILTER (broken) AS disconnected_views,
    count(*) FILTER (stale AND NOT broken) AS stale_views
FROM dashboard_requests LEFT JOIN warnings USING (request_id)
WHERE viewed_on <= DATE '2026-06-30'
GROUP BY ALL
