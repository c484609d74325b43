"""Resolve run options into the requested locations and date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylift.functions import named
from skylift.functions.text import split_names
from skylift.operators.joins import join_lookup

DEFAULT_LOOKBACK_DAYS = 7

# Runs over all cities are salted into this many buckets, so that no single task emits every city.
_SALT_BUCKETS = 1024


def with_run_scope(runs: DataFrame) -> DataFrame:
    """Add ``names`` (null for all cities) and the inclusive ``start_date`` and ``end_date``."""
    lookback_days = f"coalesce(lookback_days, {DEFAULT_LOOKBACK_DAYS})"
    return runs.select(
        "*",
        *named(
            names=split_names("cities"),
            start_date=f"date_sub(run_date, {lookback_days} - 1)",
            end_date="run_date",
        ),
    )


def _explode_requested_cities(scopes: DataFrame) -> DataFrame:
    """Return one row per run and distinct requested city."""
    return scopes.selectExpr("*", "explode(array_distinct(names)) AS city")


def with_selection_summary(scopes: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``selected`` location count and the ``unknown_cities`` requested by each run.

    The collected array is bounded because a run's city names all come from a single string.
    """
    known_cities = locations.selectExpr("city", "true AS known")
    run_summaries = (
        join_lookup(_explode_requested_cities(scopes), known_cities, ["city"])
        .groupBy("run_id")
        .agg(
            *named(
                _known="count(known)",
                unknown_cities="sort_array(collect_list(city) FILTER (WHERE known IS NULL))",
            )
        )
    )
    selected_count = F.coalesce("_known", locations.selectExpr("count(*)").scalar())
    return (
        scopes.join(run_summaries, "run_id", "left")
        .withColumn("selected", selected_count)
        .drop("_known")
    )


def select_locations(scopes: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per run and location, matched by exact name. Null ``names`` selects all."""
    salted_scopes = scopes.filter("names IS NULL").selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _share"
    )
    salted_locations = locations.selectExpr(
        "*", f"pmod(hash(city), {_SALT_BUCKETS}) AS _share"
    )
    # The output is far larger than either input, so input size must not determine parallelism.
    num_partitions = scopes.sparkSession.sparkContext.defaultParallelism
    salted_scopes = salted_scopes.repartition(num_partitions, "_share")
    salted_locations = salted_locations.repartition(num_partitions, "_share")
    all_city_matches = salted_scopes.join(salted_locations, "_share").drop("_share")
    return join_lookup(
        _explode_requested_cities(scopes), locations, ["city"], "inner"
    ).unionByName(all_city_matches)


def find_unknown_cities(scopes: DataFrame, locations: DataFrame) -> DataFrame:
    """Return requested cities that aren't configured, with their 1-based position in the list."""
    requested = scopes.selectExpr("run_id", "posexplode(names) AS (index, city)")
    unknown = join_lookup(requested, locations.select("city"), ["city"], "left_anti")
    return unknown.selectExpr("run_id", "index + 1 AS position", "city AS name")


def with_request_context(
    daily_weather: DataFrame, scopes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the run date, location columns and a flag for whether the run requested the row.

    Each row is checked against its own run, which avoids a cross join of runs and locations. Rows
    whose run is not in ``scopes`` are dropped.
    """
    run_filters = scopes.selectExpr(
        "run_id", "names", "start_date", "end_date AS pipeline_run_date"
    )
    is_requested = """coalesce(
        date BETWEEN start_date AND pipeline_run_date AND location_order IS NOT NULL
        AND (names IS NULL OR array_contains(names, city)), false)"""
    joined = join_lookup(
        join_lookup(daily_weather, locations, ["city"]),
        run_filters,
        ["run_id"],
        "inner",
    )
    return joined.select("*", *named(is_wanted=is_requested)).drop(
        "names", "start_date"
    )
