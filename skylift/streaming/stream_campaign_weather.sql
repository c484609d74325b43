SELECT c.*, temp_mean_c, is_rainy_day, weather_marketing_score
FROM ({{latest_updates}}) c LEFT JOIN ({{latest_records}}) USING (city, date)
