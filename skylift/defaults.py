"""Default dates for jobs called from Python.

Transformations never read the system clock, so any report can be rerun for a past date. These
values match the mid-2026 snapshot of the tables. The CLI passes the current date instead.
"""

from datetime import date, datetime

HISTORY_START = date(2026, 3, 1)
"""First day for which every configured city should have weather data."""

LAST_STORED_DAY = date(2026, 6, 30)
"""Last complete day in the stored tables."""

DEFAULT_RUN_TIME = datetime(2026, 7, 1, 9, 0)
"""Time at which analysts open the dashboard after the last stored day."""

LAST_FEED_DAY = date(2026, 7, 4)
"""Last day covered by the source feeds."""
