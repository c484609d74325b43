SELECT city, date, count(*) AS readings, count(DISTINCT received_at) AS deliveries,
    count(DISTINCT hh)::INT AS hours_present,
    (count(DISTINCT hh) FILTER (temperature_2m IS NOT NULL))::INT AS temperature_hours,
    (count(DISTINCT hh) FILTER (precipitation IS NOT NULL))::INT AS precipitation_hours,
    (count(DISTINCT hh) FILTER (windspeed_10m IS NOT NULL))::INT AS wind_hours,
    (count(DISTINCT hh) FILTER (relativehumidity_2m IS NOT NULL))::INT AS humidity_hours,
    temperature_hours + precipitation_hours + wind_hours + humidity_hours = 96 AS is_complete
FROM (SELECT *, substring(time, 12, 2) AS hh FROM ({{dated_readings}}))
WHERE regexp_full_match(hh, '[01][0-9]|2[0-3]')
GROUP BY city, date
