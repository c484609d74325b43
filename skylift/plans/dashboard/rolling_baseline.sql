SELECT brand, channel, weeks_ago, DATE '2026-06-30' - 7 * weeks_ago AS week_end,
    conversions, baseline_weeks, baseline, deviation
FROM ({{stored_baselines}})
