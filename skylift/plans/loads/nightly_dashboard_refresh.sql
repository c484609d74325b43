SELECT *, {{cost_per_conversion}} AS cost_per_conversion
FROM (
    SELECT brand, channel, {{measure_sums}},
        count(is_rainy_day) AS rows_with_weather,
        count(*) FILTER (is_rainy_day) AS rainy_rows,
        avg(weather_marketing_score) AS avg_score
    FROM ({{campaign_nightly_merge}}) LEFT JOIN ({{refreshed_weather}}) USING (city, date)
    WHERE date BETWEEN DATE '2026-06-28' AND DATE '2026-07-04'
    GROUP BY brand, channel
)
