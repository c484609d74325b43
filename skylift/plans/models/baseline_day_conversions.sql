-- The daily conversions that each channel's robust baseline is taken from.
WITH days AS (
    SELECT brand, channel, date, sum(conversions) AS x
    FROM campaign_daily
    WHERE date BETWEEN DATE '2026-05-27' AND DATE '2026-06-23'
    GROUP BY ALL
)
SELECT brand, channel, list(x::DOUBLE) AS xs FROM days WHERE x IS NOT NULL GROUP BY ALL
