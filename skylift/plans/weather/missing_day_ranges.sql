WITH wanted AS (
    SELECT city, lat, lon, DATE '2026-03-01' + unnest(range(122))::INT AS date FROM locations
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS run
    FROM wanted ANTI JOIN weather_daily USING (city, date)
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS missing_days, lat, lon
FROM missing
GROUP BY city, lat, lon, run
