"""Streaming health monitoring for the weather service and marketing source connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.functions import literal, named
from skylift.operators.joins import join_lookup
from skylift.operators.slices import range_partition_into_slices, with_next_marked_row
from skylift.registry import job
from skylift.schemas import SOURCE_KEY, SYNC_STATUS, WEATHER_RESPONSES, TableSpec
from skylift.session import materialize
from skylift.sources.responses import MIN_ERROR_STATUS
from skylift.sources.tables import read_feed
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates
from skylift.streaming.runner import process_pending_batches, merge_into_history

HEALTH_WINDOW = "30 minutes"

_HEALTH_COUNTS = {
    "tries": "count(*)",
    "retries": "count_if(attempt > 1)",
    "timeouts": "count_if(failure = 'timeout')",
    "connection_errors": "count_if(failure = 'connection')",
    "http_errors": f"count_if(http_status >= {MIN_ERROR_STATUS})",
    "answered_ok": f"count_if(http_status < {MIN_ERROR_STATUS})",
}

ATTEMPT_HISTORY = TableSpec(
    "fetch_health_tries",
    {
        **WEATHER_RESPONSES.pick(
            "response_id", "fetched_at", "attempt", "failure", "http_status"
        ),
        "date": "date not null",
    },
    by_date=True,
)

FETCH_HEALTH = TableSpec(
    "fetch_health",
    {
        "window_start": "timestamp_ntz not null",
        **dict.fromkeys(_HEALTH_COUNTS, "bigint not null"),
        "date": "date not null",
    },
    by_date=True,
)

CHECK_HISTORY = TableSpec(
    "connection_outages_checks",
    {**SYNC_STATUS.fields, "date": "date not null"},
    by_date=True,
)

# Partitioned by outage start date.
OUTAGES = TableSpec(
    "connection_outages",
    {
        "first_status_id": "bigint not null",
        **SYNC_STATUS.pick(*SOURCE_KEY),
        "started_at": "timestamp_ntz not null",
        "ended_at": "timestamp_ntz",
        "failed_checks": "bigint not null",
        "detail": "string",
        "date": "date not null",
    },
    by_date=True,
)


def aggregate_health_windows(attempts: DataFrame) -> DataFrame:
    """Deduplicate fetch attempts and compute health counts per 30-minute window."""
    windows = attempts.distinct().groupBy("date", F.window("fetched_at", HEALTH_WINDOW))
    return windows.agg(*named(**_HEALTH_COUNTS)).selectExpr(
        "window.start AS window_start", "*"
    )


def find_outages(checks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed checks for a source, ignoring duplicates.

    Failed checks belong to the same outage when they share the same next successful check.
    """
    order_cols = ["checked_at", "status_id"]
    deduplicated = checks.selectExpr(
        *SOURCE_KEY, *order_cols, "connected", "IF(connected, NULL, detail) AS detail"
    ).distinct()
    partitioned = range_partition_into_slices(deduplicated, [*SOURCE_KEY, *order_cols])
    return (
        with_next_marked_row(
            partitioned, SOURCE_KEY, is_mark="connected", value="checked_at"
        )
        .filter("NOT connected")
        .groupBy(*SOURCE_KEY, "next_mark")
        .agg(
            *named(
                failed_checks="count(*)",
                first="min(struct(checked_at, status_id, detail))",
            )
        )
        .selectExpr(
            "first.status_id AS first_status_id",
            *SOURCE_KEY,
            "first.checked_at AS started_at",
            "next_mark.value AS ended_at",
            "failed_checks",
            "first.detail",
            "date(first.checked_at) AS date",
        )
    )


def update_outages(outages: Table, new_checks: DataFrame, history: Table) -> None:
    """Incrementally update outages from new checks, which must already be in ``history``.

    Outages that ended before their source's earliest new check are unchanged. Each source is
    reprocessed from that check or from the start of an affected outage, whichever is earlier.
    Only the partitions for the old and new start dates of affected outages are rewritten.
    """
    earliest_new = new_checks.groupBy(*SOURCE_KEY).agg(
        *named(since="min(struct(checked_at, status_id))")
    )
    source_outages = join_lookup(outages.read(), earliest_new, SOURCE_KEY, "inner")
    stale = materialize(
        source_outages.filter("coalesce(ended_at >= since.checked_at, true)")
    )
    stale_starts = stale.select(
        *SOURCE_KEY,
        *named(since="struct(started_at AS checked_at, first_status_id AS status_id)"),
    )
    candidates = earliest_new.unionByName(stale_starts)
    lower_bounds = materialize(
        candidates.groupBy(*SOURCE_KEY).agg(*named(since="min(since)"))
    )
    (min_date,) = lower_bounds.selectExpr("date(min(since.checked_at))").first()
    recent_checks = history.read().filter(
        f"date >= {literal(min_date)}" if min_date else "false"
    )
    source_checks = join_lookup(recent_checks, lower_bounds, SOURCE_KEY, "inner")
    recomputed = materialize(
        find_outages(source_checks.filter("struct(checked_at, status_id) >= since"))
    )

    dates = collect_distinct_dates(
        recomputed.select("date").union(stale.select("date"))
    )
    unchanged = outages.read(dates).join(stale, "first_status_id", "left_anti")
    updated = materialize(recomputed.unionByName(unchanged))
    outages.rewrite(updated)
    outages.clear(sorted(set(dates) - set(collect_distinct_dates(updated))))


@job
def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``fetch_health`` with weather service attempts and failures per 30-minute window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    health = warehouse.table(FETCH_HEALTH)
    history = warehouse.table(ATTEMPT_HISTORY)

    def process_batch(attempts: DataFrame, _: str) -> None:
        dates = merge_into_history(history, attempts, DataFrame.distinct)
        health.overwrite(aggregate_health_windows(history.read(dates)))

    responses = read_feed(spark, data_dir, WEATHER_RESPONSES, files_per_batch)
    # Prune columns before the sink so the scan skips the response bodies.
    stream_df = responses.selectExpr("*", "date(fetched_at) AS date").select(
        *ATTEMPT_HISTORY.columns
    )
    process_pending_batches(stream_df, warehouse, "stream_fetch_health", process_batch)
    return health.read().drop("date")


@job
def stream_connection_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``connection_outages`` with each outage's start time and recovery time, if any.

    Late-arriving checks are applied in event-time order and may split an outage or move its start.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    outages = warehouse.table(OUTAGES)
    history = warehouse.table(CHECK_HISTORY)

    def process_batch(checks: DataFrame, _: str) -> None:
        is_first_batch = not history.has_files()
        history.append(checks.selectExpr("*", "date(checked_at) AS date"))
        if is_first_batch:
            outages.overwrite(find_outages(checks))
        else:
            update_outages(outages, checks, history)

    stream_df = read_feed(spark, data_dir, SYNC_STATUS, files_per_batch)
    process_pending_batches(
        stream_df, warehouse, "stream_connection_outages", process_batch
    )
    return outages.read().drop("date")
