-- The counts that approx_duplicate_rate estimates.
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS stored_rows,
    count(DISTINCT city) AS cities, count(DISTINCT (city, date)) AS city_days
FROM weather_daily
GROUP BY ALL
