"""Hourly data stages of weather ingestion, each exposed as a standalone job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.operators.daily import aggregate_daily_totals, with_measures
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, DAILY_MEASURES, HOURLY_READINGS
from skylift.session import materialize
from skylift.sources.responses import (
    validate_responses,
    quarantine_responses,
    read_responses,
    explode_response_hours,
)
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse


@job
def response_validation(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every landed response and quarantine the invalid ones with their bodies."""
    columns = ["response_id", "run_id", "city", "fetched_at", "verdict", "body"]
    validated = materialize(
        validate_responses(read_responses(spark, data_dir))
        .select(*columns, *named(hours="coalesce(array_size(hourly.time), 0)"))
        .distinct()
    )
    quarantine_responses(validated, warehouse or Warehouse.scratch(spark))
    return validated.select("response_id", "run_id", "city", "verdict", "hours")


@job
def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the arrays of valid responses into one row per hour."""
    return explode_response_hours(read_responses(spark, data_dir))


@job
def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings into daily measures per city; measures without data stay null."""
    daily_measures = with_measures(
        aggregate_daily_totals(read_table(spark, data_dir, HOURLY_READINGS), ["city"])
    )
    return daily_measures.select(*CITY_DAY_KEY, "readings", *DAILY_MEASURES)
