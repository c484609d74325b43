SELECT run_id, city, lat AS latitude, lon AS longitude,
    'temperature_2m,precipitation,windspeed_10m,relativehumidity_2m' AS hourly,
    start_date, end_date, 'Asia/Kolkata' AS timezone
FROM ({{selected_locations}})
