WITH campaigns AS ({{campaign_nightly_merge}}), latest AS (SELECT DATE '2026-07-04' AS as_of)
SELECT brand, channel, conversions, baseline, deviation
FROM ({{weekly_baselines}})
WHERE weeks_ago = 0 AND deviation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY abs(deviation) DESC, channel) = 1
