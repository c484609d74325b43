-- One row per hour of every usable weather response.
SELECT *, left(time, 10)::DATE AS date
FROM (
    SELECT response_id, run_id, run_date, city, fetched_at,
        unnest(range(len(times)))::INT AS position,
        unnest(times) AS time,
        unnest((hourly -> '$.temperature_2m')::DOUBLE[]) AS temperature_2m,
        unnest((hourly -> '$.precipitation')::DOUBLE[]) AS precipitation,
        unnest((hourly -> '$.windspeed_10m')::DOUBLE[]) AS windspeed_10m,
        unnest((hourly -> '$.relativehumidity_2m')::DOUBLE[]) AS relativehumidity_2m
    FROM ({{judged_responses}})
    WHERE verdict = 'ok'
)
WHERE position IS NOT NULL
