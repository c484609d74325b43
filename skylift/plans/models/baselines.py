"""Conversion baselines that are more robust than a simple four-week mean."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import named
from skylift.functions.dates import in_last_days
from skylift.functions.sql import evaluate_once
from skylift.operators.balancing import with_expected_conversions
from skylift.operators.channels import BASELINE_WEEKS, daily_totals
from skylift.operators.local_weather import market_days, with_weather
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, SOURCE_KEY
from skylift.sources.tables import read_campaigns_and_weather, read_table

# The robust baseline clips each day's residual to this many median absolute deviations.
CLIP_DEVIATIONS = 2


def _median_expr(sorted_array: str) -> str:
    return (
        f"({sorted_array}[(day_count - 1) div 2] + {sorted_array}[day_count div 2]) / 2"
    )


def compute_robust_baselines(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Compute each channel's mean, median and Huber estimate of daily baseline-period conversions.

    A channel has at most 28 values, so the estimates are computed on an array in a single row. The
    Huber estimate is the level at which the clipped residuals sum to zero. That sum is piecewise
    linear, with breakpoints where clipping starts or stops, so interpolation gives the exact root.
    """
    daily = daily_totals(
        campaigns.filter(in_last_days(as_of - timedelta(7), 7 * BASELINE_WEEKS))
    )
    residual_sum = "aggregate(xs, 0D, (total, x) -> total + greatest(-clip, least(clip, x - level)))"
    column_exprs = {
        "median_daily": _median_expr("xs"),
        "spreads": "sort_array(transform(xs, x -> abs(x - median_daily)))",
        "clip": f"{CLIP_DEVIATIONS} * {_median_expr('spreads')}",
        "levels": "array_distinct(flatten(transform(xs, x -> array(x - clip, x + clip))))",
        "bends": f"transform(levels, level -> struct(level AS level, {residual_sum} AS pull))",
        "below": "array_max(filter(bends, bend -> bend.pull >= 0))",
        "above": "array_min(filter(bends, bend -> bend.pull < 0))",
    }
    channels = (
        daily.filter("conversions IS NOT NULL")
        .groupBy(*SOURCE_KEY)
        .agg(
            *named(
                day_count="int(count(*))",
                mean_daily="sum(conversions) / count(*)",
                xs="sort_array(collect_list(double(conversions)))",
            )
        )
    )
    for name, expr in column_exprs.items():
        channels = channels.select("*", *named(**{name: evaluate_once(expr)}))
    root = "below.level + below.pull * (above.level - below.level) / (below.pull - above.pull)"
    return channels.select(
        *SOURCE_KEY,
        "day_count",
        "mean_daily",
        "median_daily",
        *named(robust_daily=f"IF(clip = 0, median_daily, {root})"),
    )


def compute_expected_conversions(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Return actual and expected conversions per brand, city and day, with a rainy-day flag."""
    fitted = with_expected_conversions(market_days(campaigns, ["brand"]))
    return with_weather(fitted, weather).select(*fitted.columns, "is_rainy_day")


@job
def robust_channel_baseline(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Compare each channel's mean baseline with a robust one to show the effect of outliers."""
    return compute_robust_baselines(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)


@job
def market_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model conversions with market and day effects only, so the residuals show local effects."""
    return compute_expected_conversions(*read_campaigns_and_weather(spark, data_dir))
