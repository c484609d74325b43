-- The last sync and the status of each source as each request saw it, at nine in the morning.
SELECT request_id, channel, max(last_synced_at) AS last_synced_at,
    CASE
        WHEN NOT last(connected ORDER BY checked_at, status_id) THEN 'disconnected'
        WHEN max(last_synced_at) >= viewed_on - INTERVAL 15 HOUR THEN 'fresh'
        ELSE 'stale'
    END AS status
FROM dashboard_requests JOIN sync_status USING (brand)
WHERE checked_at <= viewed_on + INTERVAL 9 HOUR
GROUP BY request_id, channel, viewed_on
