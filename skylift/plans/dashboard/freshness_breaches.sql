WITH syncs AS (
    SELECT DISTINCT brand, channel, last_synced_at AS synced
    FROM sync_status
    WHERE last_synced_at <= TIMESTAMP '2026-07-01 09:00:00'
),
gaps AS (
    SELECT brand, channel,
        lead(synced, 1, TIMESTAMP '2026-07-01 09:00:00')
            OVER (PARTITION BY brand, channel ORDER BY synced) AS next_sync,
        greatest(epoch(next_sync - synced) - 86400, 0) / 3600 AS excess
    FROM syncs
)
SELECT brand, channel, count(excess) AS syncs, count(*) FILTER (excess > 0) AS breaches,
    sum(excess) AS stale_hours, max(excess) AS longest_stale_hours
FROM (SELECT DISTINCT brand, channel FROM sync_status) LEFT JOIN gaps USING (brand, channel)
GROUP BY ALL
