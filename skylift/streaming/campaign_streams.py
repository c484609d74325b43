"""Streaming jobs that maintain channel metrics as campaign updates and restatements arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_FEED_DAY
from skylift.functions import named
from skylift.functions.dates import on_dates
from skylift.operators.channels import MEASURE_SUMS, daily_totals, select_focus_channels
from skylift.operators.joins import join_lookup
from skylift.operators.versions import latest_records, latest_updates, upsert_by_key
from skylift.registry import job
from skylift.schemas import (
    CAMPAIGN_DAILY,
    CAMPAIGN_DAY_KEY,
    CAMPAIGN_MEASURES,
    CAMPAIGN_UPDATES,
    CITY_DAY_KEY,
    SOURCE_KEY,
    STAGED_RECORDS,
    WEATHER_DAILY,
    TableSpec,
)
from skylift.session import materialize, run_concurrently
from skylift.sources.payloads import (
    conform_records,
    quarantine_records,
    filter_valid_records,
)
from skylift.sources.tables import read_feed, read_table
from skylift.sources.warehouse import Warehouse
from skylift.streaming.runner import process_pending_batches, merge_into_history

_JOINED_WEATHER_COLUMNS = ["temp_mean_c", "is_rainy_day", "weather_marketing_score"]

CHANNEL_TOTALS = TableSpec(
    "live_channel_totals",
    {
        **CAMPAIGN_DAILY.pick(*SOURCE_KEY, "date"),
        "campaigns": "bigint not null",
        **CAMPAIGN_DAILY.pick(*CAMPAIGN_MEASURES),
        "spend": "decimal(28,2)",
    },
    by_date=True,
)

FOCUS_CALLOUTS = TableSpec(
    "live_focus_signal",
    {
        **CAMPAIGN_DAILY.pick(*SOURCE_KEY, "conversions"),
        "baseline": "double",
        "deviation": "double",
    },
)

# Daily totals per channel after applying campaign updates to the base table's rows.
FOCUS_TOTALS = TableSpec(
    "live_focus_signal_totals",
    CHANNEL_TOTALS.pick(*SOURCE_KEY, "date", *CAMPAIGN_MEASURES),
    by_date=True,
)

CAMPAIGN_WEATHER = TableSpec(
    "live_campaign_weather",
    {
        **CAMPAIGN_DAILY.fields,
        **{name: WEATHER_DAILY.types[name] for name in _JOINED_WEATHER_COLUMNS},
    },
    by_date=True,
)

RECORD_HISTORY = TableSpec(
    "live_campaign_weather_records",
    {
        **STAGED_RECORDS.pick("record_id"),
        **WEATHER_DAILY.pick(
            *CITY_DAY_KEY, "pipeline_run_date", *_JOINED_WEATHER_COLUMNS
        ),
    },
    by_date=True,
)


def _build_history_spec(output_spec: TableSpec) -> TableSpec:
    """Build the spec for a per-stream history table, so that streams can run concurrently."""
    return TableSpec(
        f"{output_spec.name}_updates", CAMPAIGN_UPDATES.fields, by_date=True
    )


@job
def stream_channel_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live_channel_totals`` with daily totals from each campaign's latest update."""
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = warehouse.table(CHANNEL_TOTALS)
    history = warehouse.table(_build_history_spec(CHANNEL_TOTALS))

    def process_batch(updates_df: DataFrame, _: str) -> None:
        latest_df = history.read(
            merge_into_history(history, updates_df, latest_updates)
        )
        by_day = latest_df.groupBy(*SOURCE_KEY, "date")
        totals.overwrite(by_day.agg(*named(campaigns="count(*)", **MEASURE_SUMS)))

    stream_df = read_feed(spark, data_dir, CAMPAIGN_UPDATES, files_per_batch)
    process_pending_batches(
        stream_df, warehouse, "stream_channel_totals", process_batch
    )
    return totals.read()


@job
def stream_focus_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_FEED_DAY,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each brand's callout in ``live_focus_signal`` from the base table plus updates.

    The first run aggregates the base table by channel and date. Each batch recomputes only the
    affected dates. Callouts are derived from five weeks of these totals, not from campaign rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    callouts = warehouse.table(FOCUS_CALLOUTS)
    totals = warehouse.table(FOCUS_TOTALS)
    history = warehouse.table(_build_history_spec(FOCUS_CALLOUTS))
    base_df = read_table(spark, data_dir, CAMPAIGN_DAILY)
    totals.seed(daily_totals(base_df), in_place=False)

    def refresh_callouts() -> None:
        callouts.overwrite(select_focus_channels(totals.read(), as_of))

    def process_batch(updates_df: DataFrame, _: str) -> None:
        dates = merge_into_history(history, updates_df, latest_updates)
        latest_df = history.read(dates)
        campaigns_df = upsert_by_key(
            base_df.filter(on_dates(dates)), latest_df, CAMPAIGN_DAY_KEY
        )
        totals.overwrite(daily_totals(campaigns_df))
        refresh_callouts()

    stream_df = read_feed(spark, data_dir, CAMPAIGN_UPDATES, files_per_batch)
    if not process_pending_batches(
        stream_df, warehouse, "stream_focus_signal", process_batch
    ):
        # Refresh even without new data, because the weekly windows depend on ``as_of``.
        refresh_callouts()
    return callouts.read()


@job
def stream_campaign_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live_campaign_weather`` by joining the latest campaign and weather records.

    Either side may arrive first or be restated at any time, and a stream-stream join can't retract
    its output. Both feeds are therefore unioned into one stream, and affected dates are rejoined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table(CAMPAIGN_WEATHER)
    update_history = warehouse.table(_build_history_spec(CAMPAIGN_WEATHER))
    record_history = warehouse.table(RECORD_HISTORY)

    def ingest_weather_records(staged_df: DataFrame) -> list[date]:
        conformed_df = materialize(conform_records(staged_df))
        quarantine_records(conformed_df, warehouse)
        valid_df = filter_valid_records(conformed_df).select(*RECORD_HISTORY.columns)
        return merge_into_history(record_history, valid_df, latest_records)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        updates_df = batch_df.filter("update_id IS NOT NULL").select(
            *CAMPAIGN_UPDATES.columns
        )
        staged_df = batch_df.filter("record_id IS NOT NULL").select(
            *STAGED_RECORDS.columns
        )
        update_dates, record_dates = run_concurrently(
            spark,
            lambda: merge_into_history(update_history, updates_df, latest_updates),
            lambda: ingest_weather_records(staged_df),
        )
        dates = sorted({*update_dates, *record_dates})
        target.overwrite(
            join_lookup(
                update_history.read(dates), record_history.read(dates), CITY_DAY_KEY
            )
        )

    stream_df = read_feed(
        spark, data_dir, CAMPAIGN_UPDATES, files_per_batch
    ).unionByName(
        read_feed(spark, data_dir, STAGED_RECORDS, files_per_batch),
        allowMissingColumns=True,
    )
    process_pending_batches(
        stream_df, warehouse, "stream_campaign_weather", process_batch
    )
    return target.read()
