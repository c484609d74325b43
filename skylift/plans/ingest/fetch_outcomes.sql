WITH tries AS (
    SELECT *,
        row_number() OVER in_order AS attempts,
        count(http_status) OVER (
            in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_answers
    FROM (SELECT DISTINCT * FROM weather_responses)
    WINDOW in_order AS (PARTITION BY run_id, city ORDER BY fetched_at, response_id)
)
SELECT run_id, city, attempts::INT AS attempts, [0, 2, 6][attempts] AS wait_seconds,
    CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN http_status < 400 AND json_valid(body) THEN 'fetched'
        WHEN http_status < 400 THEN 'bad_json'
        WHEN attempts = 3 THEN 'gave_up'
        ELSE 'unfinished'
    END AS outcome,
    response_id, http_status
FROM tries
WHERE attempts <= 3 AND earlier_answers = 0
QUALIFY attempts = max(attempts) OVER (PARTITION BY run_id, city)
