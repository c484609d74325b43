-- Rolls up the relation "hours" by all its columns other than the four hourly variables.
-- printf rounds a double by its exact binary value.
SELECT * EXCLUDE (temperature_2m, precipitation, windspeed_10m, relativehumidity_2m),
    count(*) AS readings,
    max(temperature_2m) AS temp_max_c,
    min(temperature_2m) AS temp_min_c,
    printf('%.2f', sum(temperature_2m::DECIMAL(18, 2))::DOUBLE / count(temperature_2m))::DOUBLE
        AS temp_mean_c,
    coalesce(sum(precipitation::DECIMAL(18, 2)), 0)::DOUBLE AS total_precipitation_mm,
    max(windspeed_10m) AS max_windspeed_kmh,
    printf(
        '%.2f', sum(relativehumidity_2m::DECIMAL(18, 2))::DOUBLE / count(relativehumidity_2m)
    )::DOUBLE AS mean_humidity_pct
FROM hours
GROUP BY ALL
