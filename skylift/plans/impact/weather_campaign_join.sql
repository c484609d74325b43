SELECT c.*, temp_mean_c, total_precipitation_mm, feels_like_category, is_rainy_day,
    weather_marketing_score
FROM campaign_daily c LEFT JOIN ({{current_weather}}) USING (city, date)
