"""The date-based train/test split for model evaluation."""

# Hold out every fifth day of the month: deterministic, and spread across all seasons and weekdays.
IS_HELD_OUT = "(day(date) % 5 = 0)"
