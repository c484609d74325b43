SELECT brand, channel, last_data_date, last_synced_at,
    epoch(TIMESTAMP '2026-07-01 09:00:00' - last_synced_at) / 3600 AS age_hours,
    coalesce(status, 'unknown') AS status
FROM (SELECT brand, channel, max(date) AS last_data_date FROM campaign_daily GROUP BY ALL)
FULL JOIN ({{sync_states}}) USING (brand, channel)
