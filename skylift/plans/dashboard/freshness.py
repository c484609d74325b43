"""Data freshness per source. A source is a (brand, channel) pair."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import DEFAULT_RUN_TIME
from skylift.functions import literal, named
from skylift.functions.dates import seconds_between
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, SOURCE_KEY, SYNC_STATUS
from skylift.sources.tables import read_table

FRESHNESS_THRESHOLD = timedelta(hours=24)
STATUSES = ["fresh", "stale", "disconnected", "unknown"]

# Dashboard requests only have a date, so they are assumed to occur at this hour.
VIEWING_HOUR = DEFAULT_RUN_TIME.hour

_CHECK_AGGREGATES = {
    "last_synced_at": "max(last_synced_at)",
    "latest": "max(struct(checked_at, status_id, connected))",
}


def _status_expr(now: str) -> str:
    """Build a SQL expression for a source's status at ``now`` from checks aggregated up to then."""
    freshness_cutoff = (
        f"{now} - INTERVAL {FRESHNESS_THRESHOLD.total_seconds():.0f} SECONDS"
    )
    return f"""CASE
        WHEN latest IS NULL THEN 'unknown' WHEN NOT latest.connected THEN 'disconnected'
        WHEN last_synced_at >= {freshness_cutoff} THEN 'fresh' ELSE 'stale' END"""


def with_sync_state(
    sources: DataFrame, sync_checks: DataFrame, now: datetime
) -> DataFrame:
    """Add ``last_synced_at`` and a ``status``: unknown, disconnected, stale or fresh.

    The full outer join keeps sources visible when they have sync checks but no data.
    """
    sync_states = sync_checks.groupBy(*SOURCE_KEY).agg(*named(**_CHECK_AGGREGATES))
    joined = sources.join(sync_states, SOURCE_KEY, "full")
    return joined.select("*", *named(status=_status_expr(literal(now)))).drop("latest")


def get_sync_states_at_view_time(views: DataFrame, sync_checks: DataFrame) -> DataFrame:
    """Return each source's ``last_synced_at`` and ``status`` as of each day its brand was viewed.

    Only checks up to the view time count, and sources with none are omitted. Checks and views are
    reduced to a daily timeline per source, and a cumulative window carries the sync state forward.
    """
    view_time_offset = f"INTERVAL {VIEWING_HOUR} HOURS"
    first_visible_date = (
        f"date(checked_at - {view_time_offset} - INTERVAL 1 MICROSECOND) + 1"
    )
    daily_checks = sync_checks.groupBy(
        *SOURCE_KEY, *named(viewed_on=first_visible_date)
    ).agg(*named(**_CHECK_AGGREGATES))
    view_dates = views.selectExpr("brand", "viewed_on", "true AS is_view").distinct()
    source_views = view_dates.join(sync_checks.select(*SOURCE_KEY).distinct(), "brand")
    cumulative_window = "OVER (PARTITION BY brand, channel ORDER BY viewed_on)"
    cumulative_aggs = {
        name: f"max({name}) {cumulative_window}" for name in _CHECK_AGGREGATES
    }
    return (
        daily_checks.unionByName(source_views, allowMissingColumns=True)
        .select(*source_views.columns, *named(**cumulative_aggs))
        .filter("is_view AND latest IS NOT NULL")
        .select(
            *SOURCE_KEY,
            "viewed_on",
            "last_synced_at",
            *named(
                status=_status_expr(
                    f"CAST(viewed_on AS TIMESTAMP_NTZ) + {view_time_offset}"
                )
            ),
        )
    )


def compute_source_freshness(
    campaigns: DataFrame, sync_checks: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest data date, last sync time, sync age and status for each source."""
    last_data_dates = campaigns.groupBy(*SOURCE_KEY).agg(
        *named(last_data_date="max(date)")
    )
    age_hours = f"double({seconds_between('last_synced_at', literal(now))}) / 3600"
    return with_sync_state(last_data_dates, sync_checks, now).select(
        *SOURCE_KEY,
        "last_data_date",
        "last_synced_at",
        *named(age_hours=age_hours),
        "status",
    )


def build_brand_overview(sources: DataFrame) -> DataFrame:
    """Roll up source freshness to one row per brand. Campaign metrics are not aggregated."""
    status_counts = {
        f"{status}_channels": f"count_if(status = '{status}')" for status in STATUSES
    }
    return sources.groupBy("brand").agg(
        *named(
            channels="count(*)",
            **status_counts,
            last_synced_at="max(last_synced_at)",
            last_data_date="max(last_data_date)",
            needs_warning="bool_or(status <> 'fresh')",
        )
    )


def summarize_stale_periods(sync_checks: DataFrame, now: datetime) -> DataFrame:
    """Count each source's sync gaps longer than 24 hours and measure the time spent stale.

    Such a gap can't fit within a calendar day, so only each day's first and last sync matter. The
    window therefore processes one row per source and day, regardless of check frequency.
    """
    syncs = sync_checks.select(
        *SOURCE_KEY,
        *named(synced=f"IF(last_synced_at <= {literal(now)}, last_synced_at, NULL)"),
    ).distinct()
    daily_syncs = syncs.groupBy(*SOURCE_KEY, *named(day="date(synced)")).agg(
        *named(syncs="count(synced)", first_sync="min(synced)", last_sync="max(synced)")
    )
    next_sync = "lead(first_sync) OVER (PARTITION BY brand, channel ORDER BY day)"
    gap_seconds = seconds_between("last_sync", f"coalesce({next_sync}, {literal(now)})")
    stale_seconds = "IF(excess < 0, 0, excess)"
    return (
        daily_syncs.select(
            "*",
            *named(
                excess=f"{gap_seconds} - {literal(FRESHNESS_THRESHOLD.total_seconds())}"
            ),
        )
        .groupBy(*SOURCE_KEY)
        .agg(
            *named(
                syncs="sum(syncs)",
                breaches="count_if(excess > 0)",
                stale_hours=f"double(sum({stale_seconds})) / 3600",
                longest_stale_hours=f"double(max({stale_seconds})) / 3600",
            )
        )
    )


@job
def channel_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report each source's last sync and data date, flagging disconnected or stale sources."""
    campaigns = read_table(spark, data_dir, CAMPAIGN_DAILY)
    return compute_source_freshness(
        campaigns, read_table(spark, data_dir, SYNC_STATUS), now
    )


@job
def freshness_breaches(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report each source's breaches of the 24-hour freshness SLA."""
    return summarize_stale_periods(read_table(spark, data_dir, SYNC_STATUS), now)


@job
def brand_switcher(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the brands for the dashboard's dropdown, each with its last sync and its warnings."""
    return build_brand_overview(channel_freshness(spark, data_dir, now=now)).orderBy(
        "brand"
    )
