-- The days of the relation "hours" that have a temperature, as they are stored.
SELECT
    * REPLACE (
        coalesce(max_windspeed_kmh, 0) AS max_windspeed_kmh,
        coalesce(mean_humidity_pct, 0) AS mean_humidity_pct
    ),
    {{day_signals}}
FROM ({{day_measures}})
WHERE temp_mean_c IS NOT NULL
