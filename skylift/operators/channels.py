"""Daily and weekly channel metrics, their baselines, and callout selection.

Every pipeline aggregates first, so a skewed brand is reduced to one row per channel and day or week
before any window or join. Metrics are never aggregated across brands.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from skylift.functions import literal, named
from skylift.functions.dates import in_last_days, weeks_ago
from skylift.functions.metrics import cost_per_conversion
from skylift.functions.numeric import safe_divide, ratio_sort_key
from skylift.schemas import CAMPAIGN_MEASURES, SOURCE_KEY

BASELINE_WEEKS = 4

# Sums ignore nulls and are null if all inputs are. The cast keeps spend's type on re-aggregation.
MEASURE_SUMS = {
    "spend": "CAST(sum(spend) AS DECIMAL(28, 2))",
    "impressions": "sum(impressions)",
    "clicks": "sum(clicks)",
    "conversions": "sum(conversions)",
}


def prior_weeks_window(weeks: int = BASELINE_WEEKS) -> str:
    """Return a window clause over a channel's prior calendar weeks. Gaps don't extend the frame."""
    frame = f"RANGE BETWEEN 1 FOLLOWING AND {weeks} FOLLOWING"
    return f"OVER (PARTITION BY brand, channel ORDER BY weeks_ago {frame})"


def mark_derived(df: DataFrame, column: str, formula: str) -> DataFrame:
    """Set column metadata marking the column as derived rather than reported by a source."""
    return df.withMetadata(column, {"derived": True, "comment": f"Derived: {formula}"})


def with_cost_per_conversion(totals: DataFrame) -> DataFrame:
    """Add ``cost_per_conversion``, marked as derived."""
    costs = totals.select("*", *named(cost_per_conversion=cost_per_conversion()))
    return mark_derived(costs, "cost_per_conversion", "spend / conversions")


def daily_totals(campaigns: DataFrame) -> DataFrame:
    """Sum the four measures by brand, channel and date."""
    return campaigns.groupBy(*SOURCE_KEY, "date").agg(*named(**MEASURE_SUMS))


def weekly_totals(
    campaigns: DataFrame, as_of: date, weeks: int | None = None, **extra_aggs: str
) -> DataFrame:
    """Aggregate the measures and any ``extra_aggs`` by brand, channel and ``weeks_ago``.

    Covers the last ``weeks`` weeks up to ``as_of``, or all history up to ``as_of`` by default.
    """
    date_filter = (
        in_last_days(as_of, 7 * weeks) if weeks else f"date <= {literal(as_of)}"
    )
    by_week = campaigns.filter(date_filter).groupBy(
        *SOURCE_KEY, *named(weeks_ago=weeks_ago(as_of))
    )
    return by_week.agg(*named(**MEASURE_SUMS, **extra_aggs))


def week_over_week_totals(
    campaigns: DataFrame, as_of: date, group_cols: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Sum the measures for the last seven days and, as ``prior_*``, for the previous seven.

    ``is_active`` is true if the group has any rows in the last seven days.
    """
    is_recent = f"date > {literal(as_of - timedelta(7))}"
    sums = {
        name: f"sum({name}) FILTER (WHERE {is_recent})" for name in CAMPAIGN_MEASURES
    }
    prior_sums = {
        f"prior_{name}": f"sum({name}) FILTER (WHERE NOT {is_recent})" for name in sums
    }
    last_two_weeks = campaigns.filter(in_last_days(as_of, 14))
    return last_two_weeks.groupBy(*group_cols).agg(
        *named(**sums, **prior_sums, is_active=f"bool_or({is_recent})")
    )


def deviation_from_baseline(conversions: str) -> str:
    """Return a SQL expression for the relative deviation of ``conversions`` from the baseline."""
    return safe_divide(
        f"{conversions} * baseline_weeks - baseline_total", "baseline_total"
    )


def with_baseline(weekly: DataFrame) -> DataFrame:
    """Add the baseline (mean of prior weeks' non-null conversions) and the deviation from it."""
    return weekly.select(
        "*",
        *named(
            baseline_total=f"sum(conversions) {prior_weeks_window()}",
            baseline_weeks=f"int(count(conversions) {prior_weeks_window()})",
        ),
    ).select(
        "*",
        *named(
            baseline=safe_divide("baseline_total", "baseline_weeks"),
            deviation=deviation_from_baseline("conversions"),
        ),
    )


def select_top_channel(
    channels: DataFrame, order_by: str, group_cols: Sequence[str] = ("brand",)
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per group, breaking ties by channel name."""
    top_rows = channels.groupBy(*group_cols).agg(
        *named(
            pick=f"min_by(struct({', '.join(channels.columns)}), struct({order_by}, channel))"
        )
    )
    return top_rows.select("pick.*")


def select_largest_deviation(
    deviations: DataFrame, group_cols: Sequence[str] = ("brand",)
) -> DataFrame:
    """Return the channel with the largest ``abs(deviation)`` per group, using exact comparison."""
    abs_diff = "abs(conversions * baseline_weeks - baseline_total)"
    candidates = deviations.filter("deviation IS NOT NULL")
    return select_top_channel(
        candidates, ratio_sort_key(f"-{abs_diff}", "baseline_total"), group_cols
    )


def select_focus_channels(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Select each brand's callout: the channel whose latest week deviates most from baseline."""
    deviations = with_baseline(
        weekly_totals(campaigns, as_of, weeks=1 + BASELINE_WEEKS)
    )
    latest_week = deviations.filter("weeks_ago = 0").drop(
        "spend", "impressions", "clicks"
    )
    return select_largest_deviation(latest_week).select(
        *SOURCE_KEY, "conversions", "baseline", "deviation"
    )
