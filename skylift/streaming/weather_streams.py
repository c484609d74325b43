"""Streaming jobs that update daily weather from API responses and hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.operators.daily import (
    MIN_MAX_AGGREGATES,
    ADDITIVE_AGGREGATES,
    merge_partial_totals,
    aggregate_daily_totals,
    build_daily_scores,
)
from skylift.operators.joins import join_lookup
from skylift.operators.versions import keep_latest
from skylift.registry import job
from skylift.schemas import (
    CITY_DAY_KEY,
    DAILY_MEASURES,
    DAILY_SIGNALS,
    HOURLY_READINGS,
    LOCATIONS,
    WEATHER_DAILY,
    WEATHER_RESPONSES,
    TableSpec,
)
from skylift.session import materialize, run_concurrently
from skylift.sources.responses import quarantine_responses, aggregate_response_days
from skylift.sources.tables import read_feed, read_table, repartition_if_small
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates
from skylift.streaming.runner import process_pending_batches

_VERSION_ORDER = ["pipeline_run_date", "fetched_at", "response_id"]

# Tracks the last merged response per city and day, since the weather table does not store it.
MERGED_VERSIONS = TableSpec(
    "weather_merged_versions",
    {
        **WEATHER_DAILY.pick(*CITY_DAY_KEY, "pipeline_run_date"),
        **WEATHER_RESPONSES.pick("fetched_at", "response_id"),
    },
    by_date=True,
)

LIVE_WEATHER = TableSpec(
    "live_daily_weather",
    {
        **WEATHER_DAILY.pick(*CITY_DAY_KEY),
        "readings": "bigint not null",
        **WEATHER_DAILY.pick(*DAILY_MEASURES, *DAILY_SIGNALS),
    },
    by_date=True,
)

# Partial aggregates: one row per micro-batch, city and day with readings.
PARTIAL_TOTALS = TableSpec(
    "live_daily_weather_totals",
    {
        **WEATHER_DAILY.pick(*CITY_DAY_KEY),
        **dict.fromkeys([*MIN_MAX_AGGREGATES, *ADDITIVE_AGGREGATES], "double"),
    },
    by_date=True,
)


def get_latest_records(daily_totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the scored record from the latest response for each configured city and day."""
    records = join_lookup(
        build_daily_scores(daily_totals), locations, ["city"], "inner"
    )
    renamed = records.withColumnRenamed("run_date", "pipeline_run_date")
    versioned = renamed.select(*WEATHER_DAILY.columns, "fetched_at", "response_id")
    return keep_latest(versioned, CITY_DAY_KEY, _VERSION_ORDER)


def _drop_outdated_records(records: DataFrame, versions: Table) -> DataFrame:
    """Drop records older than the last merged version. Equal versions are kept to allow replays."""
    if not versions.has_files():
        return records
    version_expr = f"struct({', '.join(_VERSION_ORDER)})"
    merged_versions = versions.read(collect_distinct_dates(records)).select(
        *CITY_DAY_KEY, *named(seen=version_expr)
    )
    joined = join_lookup(records, merged_versions, CITY_DAY_KEY)
    return materialize(joined.filter(f"seen IS NULL OR {version_expr} >= seen"))


@job
def incremental_weather_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert responses received since the last run into the weather table and return the table.

    Each response is aggregated separately, so overlapping fetches are never double-counted. The
    latest response for each city and day takes precedence regardless of arrival order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.adopt(data_dir, WEATHER_DAILY)
    versions = warehouse.table(MERGED_VERSIONS)
    locations = read_table(spark, data_dir, LOCATIONS)

    def upsert_batch(responses: DataFrame, _: str) -> None:
        passthrough_cols = ["run_id", "run_date", "city", "fetched_at", "body"]
        daily_totals = materialize(
            aggregate_response_days(
                repartition_if_small(responses, "response_id"), passthrough_cols
            )
        )
        records = _drop_outdated_records(
            materialize(get_latest_records(daily_totals, locations)), versions
        )
        run_concurrently(
            spark,
            lambda: table.merge(records, CITY_DAY_KEY),
            lambda: versions.merge(records, CITY_DAY_KEY),
            lambda: quarantine_responses(daily_totals, warehouse),
        )

    stream_df = read_feed(spark, data_dir, WEATHER_RESPONSES, files_per_batch)
    process_pending_batches(
        stream_df, warehouse, "incremental_weather_refresh", upsert_batch
    )
    return table.read()


@job
def stream_daily_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live_daily_weather`` from hourly readings, including late-arriving ones.

    Duplicate rows must be counted here, so each batch's totals are committed exactly once, keyed
    by batch name. Only the affected dates are re-aggregated. The streaming query is stateless and
    has no watermark, so late readings are never dropped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(LIVE_WEATHER)
    partial_totals = warehouse.table(PARTIAL_TOTALS)

    def process_batch(readings: DataFrame, batch_name: str) -> None:
        batch_totals = materialize(
            aggregate_daily_totals(readings, ["city"]).filter("date IS NOT NULL")
        )
        warehouse.commit_once(batch_name, {partial_totals: batch_totals})
        affected_totals = partial_totals.read(collect_distinct_dates(batch_totals))
        table.overwrite(
            build_daily_scores(merge_partial_totals(affected_totals, CITY_DAY_KEY))
        )

    stream_df = read_feed(spark, data_dir, HOURLY_READINGS, files_per_batch)
    process_pending_batches(stream_df, warehouse, "stream_daily_weather", process_batch)
    return table.read()
