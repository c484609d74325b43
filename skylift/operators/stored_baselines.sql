-- Weekly totals and baselines of the stored campaign table.
WITH campaigns AS (SELECT * FROM campaign_daily), latest AS (SELECT DATE '2026-06-30' AS as_of)
SELECT * FROM ({{weekly_baselines}})
