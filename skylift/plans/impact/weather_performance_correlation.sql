WITH days AS (
    SELECT brand, channel, city, date, sum(conversions) AS y FROM campaign_daily GROUP BY ALL
),
observed AS (
    SELECT brand, channel, y, weather_marketing_score AS x
    FROM days JOIN ({{current_weather}}) USING (city, date)
    WHERE y IS NOT NULL
)
SELECT brand, channel, count(x) AS observations,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT DISTINCT brand, channel FROM days) LEFT JOIN observed USING (brand, channel)
GROUP BY ALL
