WITH tries AS (
    SELECT run_id, city, count(*) AS tries, count(*) FILTER (verdict = 'ok') AS usable
    FROM ({{judged_responses}})
    GROUP BY ALL
),
received AS (
    SELECT run_id, city, count(*) AS hours,
        count(DISTINCT (response_id, date)) AS days,
        count(DISTINCT (response_id, date)) FILTER (temperature_2m IS NOT NULL) AS kept_days
    FROM ({{response_hours}})
    GROUP BY ALL
)
SELECT run_id, city, tries, usable,
    coalesce(hours, 0) AS hourly_rows,
    coalesce(kept_days, 0) AS daily_rows,
    coalesce(days - kept_days, 0) AS dropped_days,
    sum(daily_rows) OVER (PARTITION BY run_id)::BIGINT AS run_daily_rows
FROM tries LEFT JOIN received USING (run_id, city)
