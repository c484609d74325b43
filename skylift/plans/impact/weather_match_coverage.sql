WITH explained AS (
    SELECT *,
        CASE
            WHEN city IS NULL THEN 'no_city'
            WHEN (city, date) IN (SELECT (city, date) FROM weather_daily) THEN 'matched'
            WHEN city IN (SELECT city FROM locations) THEN 'missing_day'
            WHEN lower(trim(city, ' ')) IN (SELECT lower(trim(city, ' ')) FROM locations)
                THEN 'misspelled_city'
            ELSE 'unknown_city'
        END AS reason
    FROM campaign_daily
)
SELECT brand, reason, count(*) AS row_count, count(DISTINCT city) AS cities,
    sum(spend)::DECIMAL(28, 2) AS spend, sum(conversions)::BIGINT AS conversions,
    count(*) / sum(count(*)) OVER (PARTITION BY brand) AS row_share
FROM explained
GROUP BY brand, reason
