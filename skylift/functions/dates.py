"""Date and time expressions. All timestamps are local; no time zone conversion is applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from skylift.functions.sql import literal

_ISO_DATE = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_HOURS = ", ".join(f"'{hour:02}'" for hour in range(24))


def parse_iso_date(text: str) -> str:
    """Parse a YYYY-MM-DD date, or return null. A plain cast would also accept looser formats."""
    return f"IF({text} RLIKE {_ISO_DATE}, try_cast({text} AS DATE), NULL)"


def extract_date_string(timestamp: str) -> str:
    """Extract the unvalidated date part of a local timestamp such as ``2026-07-01T14:00``."""
    return f"substring({timestamp}, 1, 10)"


def extract_local_hour(timestamp: str) -> str:
    """Extract the hour (0-23) of a local timestamp like ``2026-07-01T14:00``; null if invalid."""
    digits = f"substring({timestamp}, 12, 2)"
    return f"IF({digits} IN ({_HOURS}), try_cast({digits} AS INT), NULL)"


def in_last_days(as_of: date, days: int) -> str:
    """Build a predicate for ``date`` within the last ``days`` days, up to and including ``as_of``.

    The bounds are literals, which enables partition and row group pruning.
    """
    return f"date BETWEEN {literal(as_of - timedelta(days - 1))} AND {literal(as_of)}"


def on_dates(dates: Sequence[date]) -> str:
    """Build a predicate for ``date`` in ``dates`` that supports partition pruning."""
    return f"date IN ({', '.join(map(literal, dates))})" if dates else "false"


def weeks_ago(as_of: date) -> str:
    """Count the weeks back to ``date``, where week 0 is the seven days ending on ``as_of``."""
    return f"CAST(floor(datediff({literal(as_of)}, date) / 7) AS INT)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds between two local timestamps, regardless of session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"
