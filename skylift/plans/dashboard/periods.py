"""Channel totals for the periods available in the date selector.

A period's total is the difference of two running totals, so its cost doesn't depend on its length
and no request is ever joined to all daily rows of its brand.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.operators.channels import daily_totals, with_cost_per_conversion
from skylift.operators.joins import join_lookup
from skylift.registry import job
from skylift.schemas import (
    CAMPAIGN_DAILY,
    CAMPAIGN_MEASURES,
    DASHBOARD_REQUESTS,
    SOURCE_KEY,
)
from skylift.sources.tables import read_table

SHORT_TAB_DAYS = 7
LONG_TAB_DAYS = 30

PERIOD_KEY = ["brand", "period_start", "period_end"]

# Daily totals have one row per source and date, so the date range bounds the window partition size.
_DATE_WINDOW = "PARTITION BY brand, channel ORDER BY date"

# Every period of a brand joins on this sentinel date, so it is salted to avoid skew.
_MAX_DATE_SENTINEL = "DATE '+10000-01-01'"
_SALT_BUCKETS = 16


def _running_total_exprs() -> dict[str, str]:
    """Build SQL for each measure's running total and running count of non-null days (``*_days``)."""
    running_window = f"OVER ({_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)"
    return {
        **{name: f"sum({name}) {running_window}" for name in CAMPAIGN_MEASURES},
        **{
            f"{name}_days": f"count({name}) {running_window}"
            for name in CAMPAIGN_MEASURES
        },
    }


def _period_total_expr(measure: str, delta_expr: Callable[[str], str]) -> str:
    """Build SQL for a measure's period total, using ``delta_expr`` to difference running columns.

    The total is null, not 0, if no day of the period had a value.
    """
    total = f"IF({delta_expr(f'{measure}_days')} > 0, {delta_expr(measure)}, NULL)"
    return f"CAST({total} AS DECIMAL(28, 2))" if measure == "spend" else total


def _boundary_delta_expr(column: str) -> str:
    return f"sum(IF(is_end, {column}, -{column}))"


def _lag_delta_expr(rows: int, column: str) -> str:
    return f"{column} - coalesce(lag({column}, {rows}) OVER ({_DATE_WINDOW}), 0)"


def with_period(requests: DataFrame) -> DataFrame:
    """Derive inclusive ``period_start`` and ``period_end``; drop requests with no valid period."""
    tab_days = f"IF(range_tab = '30d', {LONG_TAB_DAYS}, {SHORT_TAB_DAYS})"
    return requests.select(
        "request_id",
        "brand",
        "viewed_on",
        *named(
            period_start=f"IF(range_tab = 'custom', custom_start, viewed_on - {tab_days} + 1)",
            period_end="IF(range_tab = 'custom', custom_end, viewed_on)",
        ),
    ).filter("period_start <= period_end")


def compute_distinct_period_totals(
    periods: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return totals per distinct brand and period, for each channel with results in that period.

    A running total is valid from its date until the channel's next one and is exploded to one row
    per day in that range. A channel's latest total is open-ended and is keyed by the salted
    sentinel dates. Each of a period's two boundaries joins on both its own date and a sentinel
    date, and matches at most one total per channel.
    """
    min_date, max_date = periods.selectExpr(
        "min(period_start)", "max(period_end)"
    ).first()
    date_filter = (
        f"date BETWEEN {literal(min_date)} AND {literal(max_date)}"
        if min_date
        else "false"
    )
    periods = periods.select(*PERIOD_KEY).distinct()
    brands = periods.select("brand").distinct()
    sentinel_dates = (
        f"sequence({_MAX_DATE_SENTINEL}, {_MAX_DATE_SENTINEL} + {_SALT_BUCKETS - 1})"
    )
    effective_dates = (
        f"IF(next_date IS NULL, {sentinel_dates}, sequence(date, next_date - 1))"
    )
    lookup_dates = f"array(edge, {_MAX_DATE_SENTINEL} + pmod(hash(period_start, period_end), {_SALT_BUCKETS}))"
    running_totals = (
        join_lookup(
            daily_totals(campaigns.filter(date_filter)), brands, ["brand"], "left_semi"
        )
        .select(
            *SOURCE_KEY,
            "date",
            *named(
                **_running_total_exprs(),
                days=f"row_number() OVER ({_DATE_WINDOW})",
                next_date=f"lead(date) OVER ({_DATE_WINDOW})",
            ),
        )
        .selectExpr("*", f"explode({effective_dates}) AS listed_on")
    )
    boundaries = periods.selectExpr(
        "*", "stack(2, period_end, true, period_start - 1, false) AS (edge, is_end)"
    ).selectExpr("*", f"explode({lookup_dates}) AS listed_on")
    total_exprs = {
        name: _period_total_expr(name, _boundary_delta_expr)
        for name in CAMPAIGN_MEASURES
    }
    return (
        join_lookup(boundaries, running_totals, ["brand", "listed_on"], "inner")
        .filter("date <= edge")
        .groupBy(*PERIOD_KEY, "channel")
        .agg(*named(**total_exprs, active_days=_boundary_delta_expr("days")))
        .filter("active_days > 0")
        .drop("active_days")
    )


def compute_period_totals(periods: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return totals per request and channel with results, computing each brand's period once."""
    joined = join_lookup(
        periods, compute_distinct_period_totals(periods, campaigns), PERIOD_KEY, "inner"
    )
    totals = joined.select("request_id", "channel", *PERIOD_KEY, *CAMPAIGN_MEASURES)
    return with_cost_per_conversion(totals)


def compute_trailing_totals(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Return 7-day and 30-day totals per channel and end date with data in the trailing 30 days.

    Gaps after each day with results are padded with up to 29 null rows. This makes the dates
    contiguous over the relevant lookback, so a period is a fixed row offset.
    """
    next_date = f"lead(date) OVER ({_DATE_WINDOW})"
    padded_days = (
        daily_totals(campaigns.filter(f"date <= {literal(as_of)}"))
        .select(
            "*",
            *named(
                until=f"least({next_date} - 1, date + {LONG_TAB_DAYS - 1}, {literal(as_of)})"
            ),
        )
        .selectExpr("*", "explode(sequence(0, datediff(until, date))) AS days_after")
        .selectExpr(
            *SOURCE_KEY,
            "date + days_after AS date",
            *(
                f"IF(days_after = 0, {name}, NULL) AS {name}"
                for name in CAMPAIGN_MEASURES
            ),
        )
    )
    total_exprs = {
        f"{name}_{days}d": _period_total_expr(name, partial(_lag_delta_expr, days))
        for days in (SHORT_TAB_DAYS, LONG_TAB_DAYS)
        for name in CAMPAIGN_MEASURES
    }
    return padded_days.select(
        *SOURCE_KEY, "date", *named(**_running_total_exprs())
    ).select(*SOURCE_KEY, *named(as_of="date", **total_exprs))


@job
def brand_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand's channel totals for the selected period of every dashboard request."""
    periods = with_period(read_table(spark, data_dir, DASHBOARD_REQUESTS))
    return compute_period_totals(periods, read_table(spark, data_dir, CAMPAIGN_DAILY))


@job
def trailing_period_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Precompute the 7-day and 30-day tab totals for every channel and end date."""
    return compute_trailing_totals(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)
