"""End-to-end weather ingestion: select, parse, aggregate, score, load and report."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.clock import local_now
from skylift.functions import named
from skylift.functions.dates import on_dates
from skylift.operators.daily import build_daily_scores
from skylift.operators.joins import join_lookup
from skylift.operators.selection import (
    find_unknown_cities,
    with_request_context,
    with_run_scope,
)
from skylift.plans.ingest.fetch import Service, land_responses, plan_requests
from skylift.plans.ingest.outcomes import (
    IS_FAILED,
    IS_RECORD,
    find_skipped_cities,
    with_outcome,
)
from skylift.registry import job
from skylift.schemas import (
    CITY_DAY_KEY,
    DAILY_SIGNALS,
    INGEST_RUNS,
    LOCATIONS,
    WEATHER_DAILY,
    WEATHER_RESPONSES,
    TableSpec,
)
from skylift.session import materialize, run_concurrently
from skylift.sources.fetching import DEFAULT_RETRY, RetryPolicy
from skylift.sources.responses import (
    RESPONSE_QUARANTINE,
    find_new_rejects,
    read_responses,
    aggregate_response_days,
)
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates
from skylift.sources.weather_service import Transport, fetch_weather, https_get

logger = logging.getLogger(__name__)

PREVIEW_RECORDS = 3
PREVIEW_COLUMNS = [*CITY_DAY_KEY, "temp_mean_c", *DAILY_SIGNALS]
MAX_LOGGED_CITIES = 20

# The key includes run_id because a warehouse assigns its own IDs to the responses it fetches.
_RESPONSE_KEY = ["run_id", "response_id"]
_PREVIEW_ORDER = ["location_order", "city", "date", "response_id"]

RUN_REPORT = TableSpec(
    "ingest_run_report",
    {
        "run_id": "bigint not null",
        "outcome": "string not null",
        "selected": "bigint not null",
        "skipped": "bigint not null",
        "records": "bigint not null",
        "unknown_cities": "array<string>",
    },
)

# Fully processed responses and the number of records each one produced.
INGESTED_RESPONSES = TableSpec(
    "ingested_responses",
    {
        **WEATHER_RESPONSES.pick("response_id", "run_id", "city"),
        "records": "bigint not null",
    },
)


class RunFailedError(RuntimeError):
    """Raised when a run selects no cities or produces no records."""


@dataclass(frozen=True)
class IngestBatch:
    """The parsed responses for a set of runs, before anything is written.

    ``days`` holds all response data, including rejects, parsed and joined to its run only once.
    """

    scopes: DataFrame
    locations: DataFrame
    days: DataFrame

    @classmethod
    def of(
        cls, runs: DataFrame, locations: DataFrame, responses: DataFrame
    ) -> IngestBatch:
        scopes = with_run_scope(runs)
        # Filtering to these runs first is much cheaper than parsing other runs' responses.
        run_responses = join_lookup(
            responses, runs.select("run_id"), ["run_id"], "left_semi"
        )
        days = aggregate_response_days(
            run_responses, keep=["run_id", "city", "fetched_at", "http_status", "body"]
        )
        return cls(
            scopes,
            locations,
            materialize(with_request_context(days, scopes, locations)),
        )

    @cached_property
    def records(self) -> DataFrame:
        """The scored daily records requested by the runs."""
        return build_daily_scores(self.days.filter("is_wanted"))

    @cached_property
    def settled(self) -> DataFrame:
        """The fully processed responses: those that produced records or were rejected.

        The rest stay pending, since different options or a newly configured city may need them.
        """
        by_response = self.days.groupBy("response_id", "run_id", "city", "verdict")
        record_counts = by_response.agg(*named(records=f"count_if({IS_RECORD})"))
        return record_counts.filter("records > 0 OR verdict <> 'ok'").drop("verdict")

    def report(self, ingested: DataFrame | None = None) -> DataFrame:
        """Return one row per run, counting each new or previously ``ingested`` response once."""
        processed = (
            self.settled
            if ingested is None
            else self.settled.unionByName(ingested).distinct()
        )
        return with_outcome(self.scopes, self.locations, processed).select(
            *RUN_REPORT.columns
        )


def log_outcomes(report: DataFrame) -> None:
    """Log one summary line per outcome, at ERROR level for failed runs."""
    summary = report.groupBy("outcome").agg(
        *named(
            failed=IS_FAILED,
            runs="count(*)",
            records="sum(records)",
            skipped="sum(skipped)",
            unknown="coalesce(sum(array_size(unknown_cities)), 0)",
        )
    )
    for row in summary.collect():
        logger.log(
            logging.ERROR if row.failed else logging.INFO,
            "%(runs)d run(s) ended with %(outcome)s: %(records)d records,"
            " %(skipped)d cities skipped, %(unknown)d unknown names",
            row.asDict(),
        )


def log_sample(batch: IngestBatch) -> None:
    """Log the first few records to show what the load is about to write."""
    sorted_records = batch.records.orderBy("run_id", *_PREVIEW_ORDER).select(
        *PREVIEW_COLUMNS
    )
    for record in (
        sorted_records.take(PREVIEW_RECORDS)
        if logger.isEnabledFor(logging.INFO)
        else ()
    ):
        logger.info("Sample record: %s", record.asDict())


def log_missing_cities(batch: IngestBatch) -> None:
    """Log a limited number of unknown and skipped cities. Two dedicated jobs list them in full."""
    unknown = find_unknown_cities(batch.scopes, batch.locations).orderBy(
        "run_id", "position"
    )
    for row in unknown.take(MAX_LOGGED_CITIES):
        logger.warning(
            "Run %d asked for %r, which isn't configured", row.run_id, row.name
        )
    skipped = find_skipped_cities(batch.scopes, batch.locations, batch.days)
    for row in skipped.orderBy("run_id", "city").take(MAX_LOGGED_CITIES):
        logger.warning("Run %d skipped %r: %s", row.run_id, row.city, row.reason)


def preview(batch: IngestBatch) -> DataFrame:
    """Return each run's first few records in configured city order, with its total record count."""
    window_spec = f"PARTITION BY run_id ORDER BY {', '.join(_PREVIEW_ORDER)}"
    # Spark applies the per-run limit in each task before the shuffle, so nightly runs cause no skew.
    top_records = batch.records.select(
        "*", *named(position=f"row_number() OVER ({window_spec})")
    ).filter(f"position <= {PREVIEW_RECORDS}")
    totals = batch.records.groupBy("run_id").agg(*named(total_records="count(*)"))
    return top_records.join(totals, "run_id").select(
        "run_id", "position", *PREVIEW_COLUMNS, "total_records"
    )


def load_batch(batch: IngestBatch, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Append the records and return them as stored, along with new or updated run reports.

    Records, rejects and processed response IDs are committed atomically, so nothing is lost or
    loaded twice. A run's report is updated whenever more of its responses arrive.
    """
    specs = (WEATHER_DAILY, RESPONSE_QUARANTINE, INGESTED_RESPONSES, RUN_REPORT)
    weather, quarantine, ingested, reports = map(warehouse.table, specs)
    appends = {
        weather: batch.records,
        quarantine: find_new_rejects(batch.days, quarantine),
        ingested: batch.settled,
    }
    report = batch.report(ingested.read() if ingested.has_files() else None)
    changed = report.exceptAll(reports.read()) if reports.has_files() else report
    load_id, report_updates = run_concurrently(
        warehouse.spark, lambda: warehouse.commit(appends), lambda: materialize(changed)
    )
    reports.merge(report_updates, ["run_id"])
    return weather.read_loads(load_id), report_updates


def _with_option_overrides(
    runs: DataFrame, cities: str | None, days: int | None
) -> DataFrame:
    overrides = {"cities": cities, "lookback_days": days}
    return runs.withColumns(
        {name: F.lit(v) for name, v in overrides.items() if v is not None}
    )


def _read_landed_responses(
    runs: DataFrame, data_dir: str, warehouse: Warehouse | None
) -> tuple[IngestBatch, DataFrame | None]:
    """Return the runs' pending batch and any already ingested responses, without writing."""
    spark = runs.sparkSession
    responses = read_responses(spark, data_dir)
    processed = None
    if warehouse and (ingested := Table(warehouse, INGESTED_RESPONSES)).was_written():
        ingested.open()
        responses = ingested.unseen_few(responses, *_RESPONSE_KEY)
        processed = ingested.read()
    return (
        IngestBatch.of(runs, read_table(spark, data_dir, LOCATIONS), responses),
        processed,
    )


def fetch_and_ingest(
    runs: DataFrame,
    locations: DataFrame,
    service: Service,
    *,
    cities: str | None = None,
    days: int | None = None,
    dry_run: bool = False,
    warehouse: Warehouse | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the weather selected by the runs and load it, or only preview it in a dry run.

    ``cities`` and ``days`` override the runs' own options. Cities without a valid response are
    skipped. Returns the new rows or the preview, along with the run report.
    """
    runs = _with_option_overrides(runs, cities, days).withColumn(
        "dry_run", F.lit(dry_run)
    )
    requests = plan_requests(runs, locations)
    if dry_run:
        attempts = materialize(service(requests))
        responses = attempts.withColumn("response_id", F.monotonically_increasing_id())
    else:
        warehouse = warehouse or Warehouse.scratch(runs.sparkSession)
        warehouse.table(INGEST_RUNS).append_unseen(runs, ["run_id"])
        responses = land_responses(requests, warehouse, service)
    batch = IngestBatch.of(runs, locations, responses)
    log_missing_cities(batch)
    report = materialize(batch.report())
    log_outcomes(report)
    log_sample(batch)
    return preview(batch) if dry_run else load_batch(batch, warehouse)[0], report


@job
def weather_ingest_append(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: str | None = None,
    days: int | None = None,
    dry_run: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process landed responses and append the scored daily records to ``weather_daily``.

    Loads every response the warehouse hasn't ingested yet, including late arrivals, and returns
    the new rows. ``cities`` and ``days`` override the options recorded with each run. With
    ``dry_run``, it processes the runs started as dry runs instead, writes nothing and returns
    their preview. Use ``pending_load_preview`` to preview regular runs.
    """
    runs = read_table(spark, data_dir, INGEST_RUNS).filter(
        "dry_run" if dry_run else "NOT dry_run"
    )
    runs = _with_option_overrides(runs, cities, days)
    batch, _ = _read_landed_responses(runs, data_dir, None if dry_run else warehouse)
    if dry_run:
        result, report = preview(batch), batch.report()
    else:
        log_sample(batch)
        result, report = load_batch(batch, warehouse or Warehouse.scratch(spark))
    log_outcomes(report)
    return result


@job
def weather_ingest_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: str | None = None,
    days: int | None = None,
) -> DataFrame:
    """Preview what the dry runs would load, without creating or writing any table."""
    return weather_ingest_append(
        spark, data_dir, cities=cities, days=days, dry_run=True
    )


@job
def pending_load_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: str | None = None,
    days: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Preview the records each regular run would append, and count those already stored.

    Given a warehouse, its ingested responses are excluded and its rows count as stored, just as
    in the actual load. No table is created, and the load stays pending.
    """
    regular_runs = read_table(spark, data_dir, INGEST_RUNS).filter("NOT dry_run")
    runs = _with_option_overrides(regular_runs, cities, days)
    batch, processed = _read_landed_responses(runs, data_dir, warehouse)
    _, dates = run_concurrently(
        spark,
        lambda: log_outcomes(batch.report(processed)),
        lambda: collect_distinct_dates(batch.records),
    )
    stored = read_table(spark, data_dir, WEATHER_DAILY)
    if warehouse and Table(warehouse, WEATHER_DAILY).was_written():
        stored = stored.union(warehouse.table(WEATHER_DAILY).read())
    stored_keys = stored.filter(on_dates(dates)).select(*CITY_DAY_KEY).distinct()
    duplicates = join_lookup(batch.records, stored_keys, CITY_DAY_KEY, "left_semi")
    counts = duplicates.groupBy("run_id").agg(*named(already_stored="count(*)"))
    return preview(batch).join(counts, "run_id", "left").fillna(0, ["already_stored"])


@job
def live_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date,
    cities: str | None = None,
    days: int | None = None,
    dry_run: bool = False,
    warehouse: Warehouse | None = None,
    transport: Transport = https_get,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Start a new run: call the weather service for the selected cities, then load or preview.

    Only ``locations`` is read from ``data_dir``. Raises ``RunFailedError`` if the run selects no
    cities or produces no records.
    """
    run_row = (time.time_ns() // 1000, today, local_now(), cities, days, dry_run)
    result, report = fetch_and_ingest(
        spark.createDataFrame([run_row], INGEST_RUNS.ddl),
        read_table(spark, data_dir, LOCATIONS),
        partial(
            fetch_weather, transport=transport, policy=policy, connections=connections
        ),
        dry_run=dry_run,
        warehouse=warehouse,
    )
    if failure := report.filter(IS_FAILED).first():
        raise RunFailedError(f"Run {failure.run_id} ended with {failure.outcome}")
    return result
