-- Each brand's observations, as [clicks, rate, 1, temperature, rain and wind penalty].
SELECT brand,
    list([
        clicks,
        conversions / clicks,
        1,
        least(10, abs(temp_mean_c - 23) * 0.5),
        least(5, total_precipitation_mm),
        greatest(0, (coalesce(max_windspeed_kmh, 0) - 20) * 0.05)
    ]) AS observed
FROM campaign_daily JOIN ({{current_weather}}) USING (city, date)
WHERE clicks > 0 AND conversions IS NOT NULL
GROUP BY brand
