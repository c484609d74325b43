WITH markets AS (
    SELECT brand, city, count(*) AS row_count, sum(spend)::DECIMAL(28, 2) AS spend,
        sum(conversions)::BIGINT AS conversions, max(date) AS last_seen
    FROM campaign_daily ANTI JOIN locations USING (city)
    GROUP BY ALL
)
SELECT m.*, count(*) AS candidates, if(count(*) = 1, any_value(l.city), NULL) AS configured_city
FROM markets m JOIN locations l ON lower(trim(m.city, ' ')) = lower(trim(l.city, ' '))
GROUP BY ALL
