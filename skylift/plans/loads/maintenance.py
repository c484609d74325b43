"""One-off maintenance of the weather table: backfill and deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import DEFAULT_RUN_TIME
from skylift.functions import literal, named
from skylift.functions.dates import extract_date_string, parse_iso_date
from skylift.operators.daily import aggregate_daily_totals, build_daily_scores
from skylift.operators.joins import join_lookup
from skylift.operators.versions import get_latest_weather, keep_latest
from skylift.registry import job
from skylift.schemas import (
    CITY_DAY_KEY,
    HOURLY_READINGS,
    LOCATIONS,
    WEATHER_DAILY,
    TableSpec,
)
from skylift.session import materialize, run_concurrently
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates

_DELIVERY_KEY = ["city", "received_at"]

READING_QUARANTINE = TableSpec(
    "reading_quarantine", {**HOURLY_READINGS.fields, "problem": "string not null"}
)

COMPACTED_WEATHER = TableSpec(
    "weather_daily_compacted", WEATHER_DAILY.fields, by_date=True
)


class KeyValidationError(RuntimeError):
    """Raised when a compacted table has missing, duplicate or unexpected keys."""


def build_archive_records(
    readings: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    """Build one scored record per configured city and day, using only its latest delivery."""
    deliveries = aggregate_daily_totals(readings, _DELIVERY_KEY)
    daily_scores = build_daily_scores(
        keep_latest(deliveries, CITY_DAY_KEY, ["received_at"])
    )
    return join_lookup(daily_scores, locations, ["city"], "inner").select(
        "*", *named(pipeline_run_date=literal(today))
    )


def find_invalid_readings(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return readings that lack a valid date or configured city, with the reason in ``problem``."""
    problem_expr = f"""CASE
        WHEN {parse_iso_date(extract_date_string("time"))} IS NULL THEN 'no_date'
        WHEN configured IS NULL THEN 'unknown_city' END"""
    joined = join_lookup(
        readings, locations.selectExpr("city", "true AS configured"), ["city"]
    )
    return joined.select("*", *named(problem=problem_expr)).filter(
        "problem IS NOT NULL"
    )


def verify_keys(source: DataFrame, compacted: DataFrame) -> None:
    """Raise unless ``compacted`` has each city-day key in ``source`` exactly once and no others."""
    all_keys = source.selectExpr(*CITY_DAY_KEY, "false AS kept").unionByName(
        compacted.selectExpr(*CITY_DAY_KEY, "true AS kept")
    )
    key_counts = all_keys.groupBy(*CITY_DAY_KEY).agg(
        *named(rows="count_if(kept)", invented="bool_and(kept)")
    )
    if mismatch := key_counts.filter("rows <> 1 OR invented").first():
        raise KeyValidationError(
            f"Expected each key of the source exactly once, but found {mismatch}"
        )


def deduplicate_table(table: Table) -> None:
    """Deduplicate a weather table in place, rewriting only date partitions with duplicate keys."""
    if dates := collect_distinct_dates(
        table.read().groupBy(*CITY_DAY_KEY).count().filter("count > 1")
    ):
        table.rewrite(get_latest_weather(table.read(dates)))


@job
def backfill_from_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = DEFAULT_RUN_TIME.date(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert scored daily weather records from the hourly archive; return the rows written."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, HOURLY_READINGS)
    locations = read_table(spark, data_dir, LOCATIONS)
    table = warehouse.table(WEATHER_DAILY)
    quarantine = warehouse.table(READING_QUARANTINE)
    invalid = find_invalid_readings(readings, locations).select(
        *READING_QUARANTINE.columns
    )

    def upsert_records() -> DataFrame:
        records = build_archive_records(readings, locations, today).select(
            *WEATHER_DAILY.columns
        )
        records = materialize(records)
        stored = table.read(table.merge(records, CITY_DAY_KEY))
        return join_lookup(
            stored, records.select(*CITY_DAY_KEY), CITY_DAY_KEY, "left_semi"
        )

    # Readings have no key, so compare whole rows, counting each duplicate separately.
    written, _ = run_concurrently(
        spark,
        upsert_records,
        lambda: quarantine.append(invalid.exceptAll(quarantine.read())),
    )
    return written


@job
def compact_daily_table(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated weather table to ``weather_daily_compacted`` and validate its keys."""
    source = read_table(spark, data_dir, WEATHER_DAILY)
    table = (warehouse or Warehouse.scratch(spark)).table(COMPACTED_WEATHER)
    table.replace(get_latest_weather(source))
    verify_keys(source, table.read())
    return table.read()
