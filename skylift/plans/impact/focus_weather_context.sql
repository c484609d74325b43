SELECT brand, channel, deviation,
    avg(weather_marketing_score) FILTER (date >= DATE '2026-06-24') AS avg_score,
    avg(is_rainy_day::INT) FILTER (date >= DATE '2026-06-24') AS rainy_share,
    avg(weather_marketing_score) FILTER (date < DATE '2026-06-24') AS baseline_avg_score,
    avg(is_rainy_day::INT) FILTER (date < DATE '2026-06-24') AS baseline_rainy_share
FROM ({{focus_signal}}) JOIN ({{weather_campaign_join}}) USING (brand, channel)
WHERE date BETWEEN DATE '2026-05-27' AND DATE '2026-06-30'
GROUP BY ALL
