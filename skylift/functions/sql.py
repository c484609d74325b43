"""Conversions between Python values, SQL expression strings and columns."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def literal(value: datetime | date | float) -> str:
    """Format a value as a SQL literal. Numbers become exact decimals; datetimes are local time."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"({Decimal(str(value)):f})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within the ``body`` expression."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst's predicate pushdown inlines a projected expression at every reference in a filter.
    It can't inline a generator, and this one yields exactly one row per input row.
    """
    return f"explode(array({expression}))"
