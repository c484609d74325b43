SELECT response_id, position, city, time,
    temperature_2m, precipitation, windspeed_10m, relativehumidity_2m
FROM ({{response_hours}})
