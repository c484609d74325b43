WITH winners AS ({{latest_updates}})
SELECT * FROM campaign_daily ANTI JOIN winners USING (campaign_id, date)
UNION ALL
SELECT * FROM winners
