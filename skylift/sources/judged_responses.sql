-- Each distinct weather response with its verdict, and its arrays where the verdict is ok.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM weather_responses)
),
parts AS (
    SELECT *,
        document -> '$.hourly' AS hourly,
        json_type(document, '$.hourly.time') AS time_type,
        document ->> '$.hourly.time[*]' AS times
    FROM parsed
),
flawed_variables AS (
    SELECT response_id
    FROM parts,
        unnest(['temperature_2m', 'precipitation', 'windspeed_10m', 'relativehumidity_2m']) v(name)
    WHERE json_type(hourly, '$.' || name) <> 'ARRAY'
        OR json_array_length(hourly, '$.' || name) < len(times)
        OR NOT list_has_all(
            ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
            json_type(json_extract(hourly, '$.' || name), '$[*]')
        )
)
SELECT response_id, run_id, run_date, city, fetched_at, hourly, times,
    CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'OBJECT'
            OR json_type(document, '$.hourly') <> 'OBJECT'
            OR time_type <> 'ARRAY'
            OR len(list_filter(times, lambda t: t IS NULL OR left(t, 10)
                IS DISTINCT FROM try_cast(left(t, 10) AS DATE)::VARCHAR)) > 0
            OR response_id IN (SELECT response_id FROM flawed_variables) THEN 'malformed'
        WHEN len(times) > 0 THEN 'ok'
        ELSE 'empty'
    END AS verdict
FROM parts
