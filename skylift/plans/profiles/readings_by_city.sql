-- The values that each city's percentiles are taken from.
SELECT city,
    list(temperature_2m) AS temp, count(temperature_2m) AS temp_readings,
    list(windspeed_10m) AS wind, count(windspeed_10m) AS wind_readings
FROM hourly_readings
GROUP BY city
