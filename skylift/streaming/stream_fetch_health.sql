SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS window_start,
    count(*) AS tries,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (failure = 'timeout') AS timeouts,
    count(*) FILTER (failure = 'connection') AS connection_errors,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (http_status < 400) AS answered_ok
FROM (SELECT DISTINCT * EXCLUDE (body) FROM weather_responses)
GROUP BY ALL
