WITH checks AS (
    SELECT *,
        sum(connected::INT) OVER in_order AS good_so_far,
        lead(checked_at) OVER in_order AS next_checked_at
    FROM (SELECT DISTINCT * FROM sync_status)
    WINDOW in_order AS (PARTITION BY brand, channel ORDER BY checked_at, status_id)
)
SELECT first(status_id ORDER BY checked_at, status_id) AS first_status_id, brand, channel,
    min(checked_at) AS started_at,
    last(next_checked_at ORDER BY checked_at, status_id) AS ended_at,
    count(*) AS failed_checks,
    first(detail ORDER BY checked_at, status_id) AS detail
FROM checks
WHERE NOT connected
GROUP BY brand, channel, good_so_far
