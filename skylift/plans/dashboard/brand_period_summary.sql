SELECT *, {{cost_per_conversion}} AS cost_per_conversion
FROM (
    SELECT request_id, channel, brand, period_start, period_end, {{measure_sums}}
    FROM ({{requested_periods}}) JOIN campaign_daily USING (brand)
    WHERE date BETWEEN period_start AND period_end
    GROUP BY ALL
)
