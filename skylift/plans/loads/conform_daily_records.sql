-- Every handed-over record in typed columns, or the first field that prevents it.
WITH parsed AS (
    SELECT record_id, load_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM staged_records
),
fields(place, name, kind, required) AS (
    VALUES (1, 'city', 'text', true), (2, 'date', 'date', true), (3, 'lat', 'number', true),
        (4, 'lon', 'number', true), (5, 'temp_max_c', 'number', false),
        (6, 'temp_min_c', 'number', false), (7, 'temp_mean_c', 'number', true),
        (8, 'total_precipitation_mm', 'number', true), (9, 'max_windspeed_kmh', 'number', false),
        (10, 'mean_humidity_pct', 'number', false), (11, 'feels_like_category', 'text', true),
        (12, 'is_rainy_day', 'flag', true), (13, 'weather_marketing_score', 'number', true),
        (14, 'pipeline_run_date', 'date', true)
),
found AS (
    SELECT *,
        coalesce(json_type(document, '$.' || name), 'NULL') AS json_kind,
        json_extract_string(document, '$.' || name) AS content
    FROM parsed, fields
),
offences AS (
    SELECT record_id, arg_min(name, place) AS field
    FROM found
    WHERE CASE
        WHEN json_kind = 'NULL' THEN required
        WHEN kind = 'text' THEN json_kind <> 'VARCHAR'
        WHEN kind = 'flag' THEN json_kind <> 'BOOLEAN'
        WHEN kind = 'number' THEN json_kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        ELSE length(content) <> 10 OR try_cast(content AS DATE)::VARCHAR IS DISTINCT FROM content
    END
    GROUP BY record_id
),
judged AS (
    SELECT record_id, load_id,
        CASE WHEN json_type(document) = 'OBJECT' THEN field ELSE 'not_json' END AS problem,
        CASE WHEN problem IS NULL THEN document END AS good
    FROM parsed LEFT JOIN offences USING (record_id)
)
SELECT record_id, load_id, problem,
    good ->> 'city' AS city,
    (good ->> 'date')::DATE AS date,
    (good ->> 'lat')::DOUBLE AS lat,
    (good ->> 'lon')::DOUBLE AS lon,
    (good ->> 'temp_max_c')::DOUBLE AS temp_max_c,
    (good ->> 'temp_min_c')::DOUBLE AS temp_min_c,
    (good ->> 'temp_mean_c')::DOUBLE AS temp_mean_c,
    (good ->> 'total_precipitation_mm')::DOUBLE AS total_precipitation_mm,
    (good ->> 'max_windspeed_kmh')::DOUBLE AS max_windspeed_kmh,
    (good ->> 'mean_humidity_pct')::DOUBLE AS mean_humidity_pct,
    good ->> 'feels_like_category' AS feels_like_category,
    (good ->> 'is_rainy_day')::BOOLEAN AS is_rainy_day,
    (good ->> 'weather_marketing_score')::DOUBLE AS weather_marketing_score,
    (good ->> 'pipeline_run_date')::DATE AS pipeline_run_date
FROM judged
