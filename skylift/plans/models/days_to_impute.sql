-- All columns of humidity_imputation but the estimate.
WITH days AS (
    SELECT *,
        CASE
            WHEN coalesce(mean_humidity_pct, 0) = 0 THEN 'missing'
            WHEN day(date) % 5 = 0 THEN 'held_out'
        END AS role
    FROM ({{current_weather}})
)
SELECT city, date, role, mean_humidity_pct,
    coalesce(
        avg(mean_humidity_pct) FILTER (role IS NULL) OVER (PARTITION BY city),
        avg(mean_humidity_pct) FILTER (role IS NULL) OVER ()
    ) AS baseline_pct
FROM days
QUALIFY role IS NOT NULL
