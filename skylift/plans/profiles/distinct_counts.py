"""Approximate distinct counts using HyperLogLog sketches, mergeable across tasks and weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.functions.dates import weeks_ago
from skylift.operators.channels import BASELINE_WEEKS
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, WEATHER_DAILY
from skylift.sources.tables import read_table

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches are small and nearly exact.
SKETCH_BITS = 14


def _sketch_expr(*columns: str) -> str:
    """Build an HLL sketch aggregate. Values are hashed first because it skips empty strings."""
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {SKETCH_BITS})"


def _estimate_expr(sketch: str) -> str:
    """Build an expression that estimates a sketch's distinct count.

    The self-union is needed because an unmerged sketch's estimate depends on insertion order.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def count_active_markets(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Estimate distinct cities per brand for each week and for that week's baseline period.

    Sketches are built once, at weekly grain. Each baseline is the union of four weekly sketches.
    """
    weekly_sketches = (
        campaigns.filter(f"date <= {literal(as_of)}")
        .groupBy("brand", *named(week=weeks_ago(as_of)))
        .agg(
            *named(
                rows="count(*)",
                cities=f"{_sketch_expr('city')} FILTER (WHERE city IS NOT NULL)",
            )
        )
    )
    baseline_sketch = "hll_union_agg(IF(weeks_later > 0, cities, NULL))"
    return (
        weekly_sketches.selectExpr(
            "*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks_later"
        )
        .groupBy("brand", *named(weeks_ago="week - weeks_later"))
        .agg(
            *named(
                row_count="sum(rows) FILTER (WHERE weeks_later = 0)",
                markets=f"max(IF(weeks_later = 0, {_estimate_expr('cities')}, NULL))",
                baseline_markets=_estimate_expr(baseline_sketch),
            )
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_duplicate_rate(weather: DataFrame) -> DataFrame:
    """Count rows per month and estimate distinct cities, city-days and rows per city-day."""
    monthly_counts = weather.groupBy(*named(month_start="trunc(date, 'month')")).agg(
        *named(
            stored_rows="count(*)",
            cities=_estimate_expr(_sketch_expr("city")),
            city_days=_estimate_expr(_sketch_expr("city", "date")),
        )
    )
    return monthly_counts.select("*", *named(copies_per_day="stored_rows / city_days"))


@job
def approx_active_markets(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Estimate weekly distinct cities per brand to separate changes in reach from performance."""
    return count_active_markets(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)


@job
def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather table's duplicate rate in one pass to find months worth compacting."""
    return estimate_duplicate_rate(read_table(spark, data_dir, WEATHER_DAILY))
