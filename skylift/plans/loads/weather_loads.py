"""Load daily records into the weather table by append, partition overwrite or upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.operators.joins import broadcast_if_small, join_lookup
from skylift.operators.versions import latest_records
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, STAGED_RECORDS, WEATHER_DAILY, TableSpec
from skylift.session import materialize, run_concurrently
from skylift.sources.payloads import (
    conform_records,
    quarantine_records,
    read_staged,
    filter_valid_records,
)
from skylift.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# All rejected records. ``problem`` is set on the invalid ones. ``reason`` is invalid_record if the
# load's new records include an invalid one, and refused_earlier if the load was already rejected.
REJECTED_LOADS = TableSpec(
    "refused_loads",
    {**STAGED_RECORDS.fields, "problem": "string", "reason": "string not null"},
)

# One row per load for each job run that found new records in it.
LOAD_REPORT = TableSpec(
    "load_report",
    {
        "load_id": "bigint not null",
        "records": "bigint not null",
        "accepted": "boolean not null",
    },
)

PROCESSED_RECORDS = TableSpec("judged_records", STAGED_RECORDS.pick("record_id"))


def validate_and_deduplicate_batch(
    staged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the invalid records and return the latest valid one per city and day."""
    conformed = materialize(conform_records(staged))
    batch, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            latest_records(filter_valid_records(conformed)).drop("record_id")
        ),
        lambda: quarantine_records(conformed, warehouse),
    )
    return batch


def validate_loads(
    staged: DataFrame, warehouse: Warehouse
) -> dict[TableSpec, DataFrame]:
    """Validate unprocessed records and return the rows to append to each warehouse table.

    A load's new records are accepted together if all are valid and the load was never rejected.
    A late invalid record rejects those arriving with or after it, but not those already loaded.
    """
    staged = warehouse.table(PROCESSED_RECORDS).unseen_few(staged, "record_id")
    conformed = materialize(conform_records(staged).drop("payload"))
    report = warehouse.table(LOAD_REPORT)
    validations = conformed.selectExpr("load_id", "problem", "true AS is_new")
    if report.has_files():
        prior_rejections = (
            report.read().filter("NOT accepted").selectExpr("load_id", "NULL", "false")
        )
        validations = validations.union(prior_rejections)
    reason = """CASE
        WHEN count(problem) > 0 THEN 'invalid_record'
        WHEN NOT bool_and(is_new) THEN 'refused_earlier' END"""
    loads = validations.groupBy("load_id").agg(
        *named(records="count_if(is_new)", reason=reason)
    )
    loads = materialize(
        loads.filter("records > 0").selectExpr("*", "reason IS NULL AS accepted")
    )

    counts = loads.selectExpr(
        "coalesce(sum(IF(accepted, records, 0)), 0)", "count_if(NOT accepted)"
    )
    rows_loaded, loads_rejected = counts.first()
    logger.info("%d rows loaded, %d loads refused", rows_loaded, loads_rejected)
    appends = {
        WEATHER_DAILY: conformed,
        PROCESSED_RECORDS: conformed,
        LOAD_REPORT: loads,
    }
    if loads_rejected:
        rejections = loads.filter("NOT accepted").select("load_id", "reason")
        rejections = broadcast_if_small(rejections, loads_rejected)
        invalid_records = conformed.filter("problem IS NOT NULL").select(
            "record_id", "problem"
        )
        rejected_records = join_lookup(staged, rejections, ["load_id"], "inner")
        appends[REJECTED_LOADS] = rejected_records.join(
            invalid_records, "record_id", "left"
        )
        appends[WEATHER_DAILY] = join_lookup(
            conformed, rejections, ["load_id"], "left_anti"
        )
    return appends


def _prepare_table_and_batch(
    data_dir: str, warehouse: Warehouse
) -> tuple[Table, DataFrame]:
    """Concurrently prepare the weather table and the batch to load into it."""
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.adopt(data_dir, WEATHER_DAILY),
        lambda: validate_and_deduplicate_batch(
            read_staged(warehouse.spark, data_dir), warehouse
        ),
    )


@job
def conform_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged record to the weather table's schema, or report its invalid field."""
    return conform_records(read_staged(spark, data_dir)).drop("payload")


@job
def validated_append_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each staged load to the weather table in full or not at all; return the table.

    Every record is processed exactly once, including late arrivals. Rows, rejections and processed
    record IDs are committed atomically, so an interrupted run neither loses nor duplicates data.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table, appends = run_concurrently(
        spark,
        lambda: warehouse.adopt(data_dir, WEATHER_DAILY),
        lambda: validate_loads(read_staged(spark, data_dir), warehouse),
    )
    accepted = {table: appends.pop(WEATHER_DAILY)}
    warehouse.commit(
        accepted | {warehouse.table(spec): df for spec, df in appends.items()}
    )
    return table.read()


@job
def overwrite_date_range(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite date partitions of the weather table with the staged records; return the table.

    On those dates, existing cities missing from the batch are deleted. To reload only some
    cities, use ``upsert_daily_weather``.
    """
    table, batch = _prepare_table_and_batch(
        data_dir, warehouse or Warehouse.scratch(spark)
    )
    table.overwrite(batch)
    return table.read()


@job
def upsert_daily_weather(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the staged records into the weather table by city and date; return the table."""
    table, batch = _prepare_table_and_batch(
        data_dir, warehouse or Warehouse.scratch(spark)
    )
    table.merge(batch, CITY_DAY_KEY)
    return table.read()
