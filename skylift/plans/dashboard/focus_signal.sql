SELECT brand, channel, conversions, baseline, deviation,
    CASE sign(deviation) WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'level' END AS direction
FROM ({{stored_baselines}})
WHERE weeks_ago = 0 AND deviation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY abs(deviation) DESC, channel) = 1
