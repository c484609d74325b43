"""Table-level and per-city freshness checks and date gap detection for weather data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import HISTORY_START, LAST_STORED_DAY, DEFAULT_RUN_TIME
from skylift.functions import literal, named
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, LOCATIONS, WEATHER_DAILY
from skylift.sources.tables import read_table


def compute_table_staleness(weather: DataFrame, today: date) -> DataFrame:
    """Return one row with the table's latest run date, flagged as stale if before ``today``."""
    return weather.agg(
        *named(
            latest_run_date="max(pipeline_run_date)",
            days_behind=f"datediff({literal(today)}, max(pipeline_run_date))",
            is_stale=f"coalesce(max(pipeline_run_date) < {literal(today)}, true)",
        )
    )


def compute_staleness_by_city(
    weather: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    """Classify each stored or configured city as retired, never_loaded, stale or fresh."""
    latest_loads = weather.groupBy("city").agg(
        *named(latest_run_date="max(pipeline_run_date)", latest_date="max(date)")
    )
    status = f"""CASE
        WHEN configured IS NULL THEN 'retired' WHEN latest_run_date IS NULL THEN 'never_loaded'
        WHEN latest_run_date < {literal(today)} THEN 'stale' ELSE 'fresh' END"""
    return latest_loads.join(
        locations.selectExpr("city", "true AS configured"), "city", "full"
    ).select(
        *latest_loads.columns,
        *named(
            days_behind=f"datediff({literal(today)}, latest_run_date)", status=status
        ),
    )


def find_date_gaps(
    weather: DataFrame, locations: DataFrame, start: date, end: date
) -> DataFrame:
    """Find each configured city's missing date ranges between ``start`` and ``end``, inclusive.

    Gaps are derived from existing dates without generating a date spine. Each location gets a
    sentinel row on the day before ``start`` to detect a leading gap and supply the coordinates.
    """
    in_range = weather.filter(f"date BETWEEN {literal(start)} AND {literal(end)}")
    sentinels = locations.selectExpr(
        "city", f"{literal(start - timedelta(1))} AS date", "lat", "lon"
    )
    city_window = "OVER (PARTITION BY city ORDER BY date)"
    return (
        sentinels.unionByName(
            in_range.select(*CITY_DAY_KEY).distinct(), allowMissingColumns=True
        )
        .select(
            "city",
            *named(
                start_date="date + 1",
                end_date=f"coalesce(lead(date) {city_window} - 1, {literal(end)})",
                lat=f"first(lat) {city_window}",
                lon=f"first(lon) {city_window}",
            ),
        )
        .filter("start_date <= end_date AND lat IS NOT NULL")
        .select(
            "city",
            "start_date",
            "end_date",
            *named(missing_days="datediff(end_date, start_date) + 1"),
            "lat",
            "lon",
        )
    )


@job
def table_staleness_check(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Check whether the weather table was loaded today. An empty table is stale."""
    return compute_table_staleness(read_table(spark, data_dir, WEATHER_DAILY), today)


@job
def city_staleness(
    spark: SparkSession, data_dir: str, *, today: date = LAST_STORED_DAY
) -> DataFrame:
    """Check freshness per city, since a run succeeds even if it skips most cities."""
    weather = read_table(spark, data_dir, WEATHER_DAILY)
    return compute_staleness_by_city(
        weather, read_table(spark, data_dir, LOCATIONS), today
    )


@job
def missing_day_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: date = LAST_STORED_DAY,
) -> DataFrame:
    """List the date ranges that need a backfill for each city."""
    weather = read_table(spark, data_dir, WEATHER_DAILY)
    return find_date_gaps(weather, read_table(spark, data_dir, LOCATIONS), since, as_of)
