-- The update that counts for each campaign and day.
SELECT * EXCLUDE (update_id, pulled_at)
FROM campaign_updates
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, date ORDER BY pulled_at DESC, update_id DESC
) = 1
