-- The last sync and the status of each source that has checks.
SELECT brand, channel, max(last_synced_at) AS last_synced_at,
    CASE
        WHEN NOT last(connected ORDER BY checked_at, status_id) THEN 'disconnected'
        WHEN max(last_synced_at) >= TIMESTAMP '2026-06-30 09:00:00' THEN 'fresh'
        ELSE 'stale'
    END AS status
FROM sync_status
GROUP BY brand, channel
