"""Tests that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from skylift.plans.profiles import distinct_counts, percentiles
from skylift.registry import load_reference_sql
from tests.support.compare import records, run_sql
from tests.support.tables import DAY


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    result_df, sql: str, data_dir: str, *key_cols: str
) -> list[tuple[dict, dict]]:
    """Pair estimated and exact rows by key, asserting that both sides have the same keys."""
    estimated, exact = (
        {tuple(row[column] for column in key_cols): row for row in rows}
        for rows in (records(result_df), run_sql(sql, data_dir))
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_percentiles(row: dict, metric: str, observed: list[float | None]) -> None:
    ordered = np.sort([value for value in observed if value is not None])
    for column in (column for column in row if column.startswith(f"{metric}_p")):
        if not len(ordered):
            assert row[column] is None
            continue
        ranks = 1 + np.flatnonzero(np.isclose(ordered, row[column], rtol=1e-12, atol=0))
        target_rank = int(column[-2:]) / 100 * len(ordered)
        assert np.abs(ranks - target_rank).min() <= 0.01 * len(ordered) + 1


def test_weather_percentiles(spark, folder):
    sql = load_reference_sql("readings_by_city")
    result_df = percentiles.approx_weather_percentiles(spark, folder)
    for row, exact in pair_with_exact_rows(result_df, sql, folder, "city"):
        for metric in ("temp", "wind"):
            assert row[f"{metric}_readings"] == exact[f"{metric}_readings"]
            assert_percentiles(row, metric, exact[metric])


def test_cost_percentiles(spark, folder):
    sql = load_reference_sql("costs_by_channel")
    result_df = percentiles.approx_cost_percentiles(spark, folder)
    for row, exact in pair_with_exact_rows(result_df, sql, folder, "brand", "channel"):
        assert row["observations"] == len(exact["costs"])
        assert_percentiles(row, "cost", exact["costs"])


def test_active_markets(spark, folder):
    sql = load_reference_sql("exact_active_markets")
    result_df = distinct_counts.approx_active_markets(spark, folder)
    for row, exact in pair_with_exact_rows(
        result_df, sql, folder, "brand", "weeks_ago"
    ):
        assert row["row_count"] == exact["row_count"]
        for metric in ("markets", "baseline_markets"):
            assert row[metric] == pytest.approx(exact[metric], rel=0.05)


def test_duplicate_rate(spark, folder):
    sql = load_reference_sql("exact_duplicate_rate")
    result_df = distinct_counts.approx_duplicate_rate(spark, folder)
    for row, exact in pair_with_exact_rows(result_df, sql, folder, "month_start"):
        assert row["stored_rows"] == exact["stored_rows"]
        assert row["copies_per_day"] == row["stored_rows"] / row["city_days"]
        for metric in ("cities", "city_days"):
            assert row[metric] == pytest.approx(exact[metric], rel=0.05)


def test_sketches_stay_accurate_after_compression(spark):
    num_rows = 200_000
    input_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "'Acme' AS brand",
        "string(id) AS city",
        "DATE '2026-06-30' - int(id % 35) AS date",
        f"double(id * 7919 % {num_rows}) AS temperature_2m",
        "double(NULL) AS windspeed_10m",
    )
    latest_week = (
        distinct_counts.count_active_markets(input_df, DAY)
        .filter("weeks_ago = 0")
        .first()
    )
    assert latest_week.markets == pytest.approx(0.2 * num_rows, rel=0.05)
    assert latest_week.baseline_markets == pytest.approx(0.8 * num_rows, rel=0.05)
    (city_row,) = records(
        percentiles.compute_weather_percentiles(
            input_df.withColumn("city", input_df.brand)
        )
    )
    assert_percentiles(city_row, "temp", list(range(num_rows)))
    assert_percentiles(city_row, "wind", [])


def test_distinct_counts_ignore_row_order_and_duplicates(spark):
    input_df = spark.range(50_000, numPartitions=1).selectExpr(
        "'Acme' AS brand",
        "string(id) AS city",
        "DATE '2026-06-30' - int(id % 14) AS date",
    )
    shuffled_df = input_df.union(input_df).repartition(5)
    for estimate in (
        lambda df: distinct_counts.estimate_duplicate_rate(df).select(
            "cities", "city_days"
        ),
        lambda df: distinct_counts.count_active_markets(df, DAY).drop("row_count"),
    ):
        assert sorted(estimate(input_df).collect()) == sorted(
            estimate(shuffled_df).collect()
        )
