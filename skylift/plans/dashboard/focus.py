"""The dashboard's focus signal: each brand's channel that deviates most from its baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.functions.metrics import label_by_sign, change_pct, trend
from skylift.operators.channels import (
    BASELINE_WEEKS,
    deviation_from_baseline,
    prior_weeks_window,
    select_focus_channels,
    select_largest_deviation,
    weekly_totals,
    with_baseline,
)
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, CAMPAIGN_MEASURES, SOURCE_KEY
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse


def backtest_focus(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Return the focus channel per brand and past week, with its deviation the following week."""
    next_week_window = """OVER (PARTITION BY brand, channel ORDER BY weeks_ago
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    past_weeks = (
        with_baseline(
            weekly_totals(campaigns, as_of).select(
                *SOURCE_KEY, "weeks_ago", "conversions"
            )
        )
        .select("*", *named(next_conversions=f"max(conversions) {next_week_window}"))
        .filter("weeks_ago >= 1")
    )
    return select_largest_deviation(past_weeks, ["brand", "weeks_ago"]).select(
        "brand",
        "weeks_ago",
        "channel",
        "deviation",
        *named(
            next_deviation=deviation_from_baseline("next_conversions"),
            persisted="sign(deviation) * sign(next_deviation) > 0",
        ),
    )


def build_focus_funnel(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Return each brand's focus channel, with every measure compared to its own baseline."""

    def build_comparison_exprs(measure: str) -> tuple[str, str]:
        """Return the weekly value and baseline, scaled by baseline week count to avoid division."""
        baseline_window = prior_weeks_window()
        return (
            f"{measure} * count({measure}) {baseline_window}",
            f"sum({measure}) {baseline_window}",
        )

    funnel_exprs = {
        f"{m}_change_pct": change_pct(*build_comparison_exprs(m))
        for m in CAMPAIGN_MEASURES
    }
    funnel_exprs["spend_trend"] = trend(*build_comparison_exprs("spend"))
    weekly = weekly_totals(campaigns, as_of, 1 + BASELINE_WEEKS).select(
        "*", *named(**funnel_exprs)
    )
    return select_largest_deviation(
        with_baseline(weekly).filter("weeks_ago = 0")
    ).select(*SOURCE_KEY, *funnel_exprs)


@job
def focus_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_STORED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish ``focus_signal``: each brand's channel with the largest deviation in conversions."""
    direction = label_by_sign(
        "deviation", positive="over", negative="under", zero="level"
    )
    focus_channels = select_focus_channels(
        read_table(spark, data_dir, CAMPAIGN_DAILY), as_of
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.publish(
        "focus_signal", focus_channels.select("*", *named(direction=direction))
    )


@job
def rolling_baseline(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Compare each channel's weekly conversions with the mean of the preceding four weeks."""
    weekly = with_baseline(
        weekly_totals(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)
    )
    return weekly.select(
        *SOURCE_KEY,
        "weeks_ago",
        *named(week_end=f"date_sub({literal(as_of)}, 7 * weeks_ago)"),
        "conversions",
        "baseline_weeks",
        "baseline",
        "deviation",
    )


@job
def focus_signal_backtest(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Backtest focus signals by checking whether each deviation persisted for another week."""
    return backtest_focus(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)


@job
def focus_funnel_context(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Report whether each focus channel's spend, reach and clicks changed with its conversions."""
    return build_focus_funnel(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)
