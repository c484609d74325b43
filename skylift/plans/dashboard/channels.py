"""The home screen's channel table, with trend and efficiency metrics for the latest week."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY, DEFAULT_RUN_TIME
from skylift.functions import named
from skylift.functions.metrics import change_pct, trend
from skylift.functions.numeric import safe_divide, ratio_sort_key
from skylift.operators.channels import (
    week_over_week_totals,
    weekly_totals,
    with_cost_per_conversion,
)
from skylift.plans.dashboard.freshness import with_sync_state
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, CAMPAIGN_MEASURES, SOURCE_KEY, SYNC_STATUS
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse


def build_home_screen(
    campaigns: DataFrame, sync_checks: DataFrame, as_of: date, now: datetime
) -> DataFrame:
    """Return totals, trend and sync state for each channel active this week or with sync checks."""
    active_channels = week_over_week_totals(campaigns, as_of).filter("is_active")
    return with_cost_per_conversion(
        with_sync_state(active_channels, sync_checks, now)
    ).select(
        *SOURCE_KEY,
        *CAMPAIGN_MEASURES,
        "cost_per_conversion",
        *named(
            change_pct=change_pct("conversions", "prior_conversions"),
            trend=trend("conversions", "prior_conversions"),
        ),
        "last_synced_at",
        "status",
    )


def _metric_fraction_expr(metric: str, numerator: str, per: str | None = None) -> str:
    """Build a SQL struct of a metric as ``numerator / per`` for both weeks. Sums divide by 1."""
    denominator, prior_denominator = (per, f"prior_{per}") if per else ("1L", "1L")
    return f"""struct('{metric}' AS metric,
        CAST({numerator} AS DECIMAL(28, 2)) AS amount, {denominator} AS per,
        CAST(prior_{numerator} AS DECIMAL(28, 2)) AS prior_amount, {prior_denominator} AS prior_per)"""


def compute_metric_trends(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Return five rows per channel with each metric's current and prior week values and trend.

    Both weeks use a common denominator so the flat-trend threshold is checked without rounding.
    """
    fractions = [
        _metric_fraction_expr(measure, measure) for measure in CAMPAIGN_MEASURES
    ]
    fractions.append(
        _metric_fraction_expr("cost_per_conversion", "spend", per="conversions")
    )
    current = "amount * nullif(prior_per, 0)"
    prior = "prior_amount * nullif(per, 0)"
    return (
        week_over_week_totals(campaigns, as_of)
        .selectExpr(*SOURCE_KEY, f"inline(array({', '.join(fractions)}))")
        .select(
            *SOURCE_KEY,
            "metric",
            *named(
                current_value=safe_divide("amount", "per"),
                prior_value=safe_divide("prior_amount", "prior_per"),
                change_pct=change_pct(current, prior),
                trend=trend(current, prior),
            ),
        )
    )


def compute_channel_efficiency(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Compare each channel's conversion rate and cost this week with its brand's other channels.

    ``peer_cost`` is the pooled cost per conversion of the brand's other paid channels. A
    ``cost_multiple`` above 1 means this channel has a lower cost per conversion than its peers.
    """

    def sum_paid_peers(measure: str) -> str:
        paid_value = f"IF(spend IS NULL, 0, coalesce({measure}, 0))"
        return f"sum({paid_value}) OVER (PARTITION BY brand) - {paid_value}"

    rate_window = (
        f"PARTITION BY brand ORDER BY {ratio_sort_key('conversions', 'clicks')} DESC"
    )
    channel_metrics = with_cost_per_conversion(
        weekly_totals(campaigns, as_of, weeks=1)
    ).select(
        "*",
        *named(
            conversion_rate=safe_divide("conversions", "clicks"),
            place=f"rank() OVER ({rate_window})",
            peer_cost=safe_divide(
                sum_paid_peers("spend"), sum_paid_peers("conversions")
            ),
        ),
    )
    return channel_metrics.selectExpr(
        *SOURCE_KEY,
        "conversion_rate",
        "IF(conversion_rate IS NULL, NULL, place) AS rate_rank",
        "cost_per_conversion",
        "peer_cost",
        f"{safe_divide('peer_cost', safe_divide('spend', 'conversions'))} AS cost_multiple",
    )


@job
def dashboard_channel_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_STORED_DAY,
    now: datetime = DEFAULT_RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the home screen of all brands as the view ``dashboard_channels``."""
    campaigns = read_table(spark, data_dir, CAMPAIGN_DAILY)
    home_screen = build_home_screen(
        campaigns, read_table(spark, data_dir, SYNC_STATUS), as_of, now
    )
    return (warehouse or Warehouse.scratch(spark)).publish(
        "dashboard_channels", home_screen, now
    )


@job
def week_over_week_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Compute the week-over-week trend for each channel's five metrics."""
    return compute_metric_trends(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)


@job
def channel_efficiency(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Compare each brand's channels by this week's conversion rate and cost per conversion."""
    return compute_channel_efficiency(
        read_table(spark, data_dir, CAMPAIGN_DAILY), as_of
    )
