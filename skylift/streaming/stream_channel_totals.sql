SELECT brand, channel, date, count(*) AS campaigns, {{measure_sums}}
FROM ({{latest_updates}})
GROUP BY ALL
