"""Dashboard channel screens and usage metrics, with data freshness at view time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.functions.dates import weeks_ago
from skylift.functions.metrics import change_pct, trend
from skylift.operators.channels import with_cost_per_conversion
from skylift.operators.joins import join_lookup
from skylift.plans.dashboard.freshness import get_sync_states_at_view_time
from skylift.plans.dashboard.periods import (
    PERIOD_KEY,
    compute_distinct_period_totals,
    with_period,
)
from skylift.registry import job
from skylift.schemas import (
    CAMPAIGN_DAILY,
    CAMPAIGN_MEASURES,
    DASHBOARD_REQUESTS,
    SYNC_STATUS,
)
from skylift.session import materialize
from skylift.sources.tables import read_table

_VIEW_KEY = ["brand", "viewed_on"]
_SCREEN_KEY = [*PERIOD_KEY, "viewed_on"]
_TREND_KEY = ["brand", "channel", "period_end"]


def build_channel_screens(
    requests: DataFrame, campaigns: DataFrame, sync_checks: DataFrame
) -> DataFrame:
    """Return the period totals, trend and sync state at view time per request and channel.

    A channel is included if it has results in the period or a sync check by view time, so a
    long-disconnected channel stays visible. The trend compares the period's last seven days with
    the previous seven, regardless of period length. Identical screens are computed once.
    """
    request_periods = with_period(requests)
    screens = request_periods.select(*_SCREEN_KEY).distinct()
    date_ranges = screens.selectExpr(
        "brand",
        """stack(3, period_start, period_end, period_end - 6, period_end,
            period_end - 13, period_end - 7) AS (period_start, period_end)""",
    )
    totals = materialize(compute_distinct_period_totals(date_ranges, campaigns))
    weekly_totals = totals.filter("datediff(period_end, period_start) = 6")
    this_week = weekly_totals.selectExpr(*_TREND_KEY, "conversions AS this_week")
    prior_week = weekly_totals.selectExpr(
        "brand", "channel", "period_end + 7 AS period_end", "conversions AS prior_week"
    )
    sync_states = join_lookup(
        screens,
        get_sync_states_at_view_time(request_periods, sync_checks),
        _VIEW_KEY,
        "inner",
    )
    channels = (
        screens.join(totals, PERIOD_KEY)
        .join(sync_states, [*_SCREEN_KEY, "channel"], "full")
        .join(this_week, _TREND_KEY, "left")
        .join(prior_week, _TREND_KEY, "left")
    )
    return with_cost_per_conversion(
        join_lookup(request_periods, channels, _SCREEN_KEY, "inner")
    ).select(
        "request_id",
        "channel",
        *PERIOD_KEY,
        *CAMPAIGN_MEASURES,
        "cost_per_conversion",
        *named(
            change_pct=change_pct("this_week", "prior_week"),
            trend=trend("this_week", "prior_week"),
        ),
        "last_synced_at",
        *named(status="coalesce(status, 'unknown')"),
    )


def compute_weekly_usage(
    requests: DataFrame, sync_checks: DataFrame, as_of: date
) -> DataFrame:
    """Count views per brand and week, by tab and by the most severe sync warning shown."""
    daily_views = (
        requests.filter(f"viewed_on <= {literal(as_of)}")
        .groupBy(*_VIEW_KEY)
        .agg(
            *named(
                views="count(*)",
                views_30d="count_if(range_tab = '30d')",
                views_custom="count_if(range_tab = 'custom')",
            )
        )
    )
    warnings = (
        get_sync_states_at_view_time(daily_views, sync_checks)
        .groupBy(*_VIEW_KEY)
        .agg(
            *named(
                broken="bool_or(status = 'disconnected')",
                stale="bool_or(status = 'stale')",
            )
        )
    )
    return (
        daily_views.join(warnings, _VIEW_KEY, "left")
        .withColumnRenamed("viewed_on", "date")
        .groupBy("brand", *named(weeks_ago=weeks_ago(as_of)))
        .agg(
            *named(
                views="sum(views)",
                active_days="int(count(*))",
                views_7d="sum(views - views_30d - views_custom)",
                views_30d="sum(views_30d)",
                views_custom="sum(views_custom)",
                unchecked_views="sum(IF(broken IS NULL, views, 0))",
                disconnected_views="sum(IF(broken, views, 0))",
                stale_views="sum(IF(stale AND NOT broken, views, 0))",
            )
        )
    )


@job
def dashboard_period_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full channel screen for every request's period, with trend and sync warnings."""
    tables = (DASHBOARD_REQUESTS, CAMPAIGN_DAILY, SYNC_STATUS)
    return build_channel_screens(
        *(read_table(spark, data_dir, table) for table in tables)
    )


@job
def dashboard_usage_report(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Report each brand's weekly dashboard usage and how many views showed a sync warning."""
    requests = read_table(spark, data_dir, DASHBOARD_REQUESTS)
    return compute_weekly_usage(
        requests, read_table(spark, data_dir, SYNC_STATUS), as_of
    )
