SELECT brand, count(*) AS channels,
    count(*) FILTER (status = 'fresh') AS fresh_channels,
    count(*) FILTER (status = 'stale') AS stale_channels,
    count(*) FILTER (status = 'disconnected') AS disconnected_channels,
    count(*) FILTER (status = 'unknown') AS unknown_channels,
    max(last_synced_at) AS last_synced_at,
    max(last_data_date) AS last_data_date,
    fresh_channels < channels AS needs_warning
FROM ({{channel_freshness}})
GROUP BY brand
