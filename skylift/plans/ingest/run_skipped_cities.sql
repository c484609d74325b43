WITH selected AS ({{selected_locations}}),
in_range AS (
    SELECT response_id, count(temperature_2m) AS temperatures
    FROM ({{response_hours}}) JOIN selected USING (run_id, city)
    WHERE date BETWEEN start_date AND end_date
    GROUP BY response_id
),
tries AS (
    SELECT run_id, city, fetched_at, response_id, http_status,
        CASE
            WHEN verdict <> 'ok' THEN verdict
            WHEN temperatures IS NULL THEN 'out_of_range'
            WHEN temperatures = 0 THEN 'no_temperature'
            ELSE 'delivered'
        END AS outcome
    FROM ({{judged_responses}})
    JOIN (SELECT DISTINCT response_id, http_status FROM weather_responses) USING (response_id)
    LEFT JOIN in_range USING (response_id)
)
SELECT run_id, city, coalesce(outcome, 'no_response') AS reason,
    count(response_id) OVER one_fetch AS tries, response_id, http_status
FROM selected LEFT JOIN tries USING (run_id, city)
WINDOW one_fetch AS (PARTITION BY run_id, city)
QUALIFY count(*) FILTER (outcome = 'delivered') OVER one_fetch = 0
    AND row_number() OVER (one_fetch ORDER BY fetched_at DESC, response_id DESC) = 1
