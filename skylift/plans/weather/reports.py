"""The four standard weather reports. They read the table as stored, without deduplication."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.functions.numeric import (
    to_hundredths,
    round_half_away,
    rounded_mean,
    rounded_sum,
)
from skylift.operators.ranking import EXTREME_DAYS
from skylift.operators.slices import with_lookback_rows, with_slice
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, DAILY_SIGNALS, WEATHER_DAILY
from skylift.sources.tables import read_table

SUMMARY_LOOKBACK_DAYS = 7
TREND_WINDOW_ROWS = 3

WEEKLY_AGGREGATES = {
    "avg_temp_c": rounded_mean("temp_mean_c", 1),
    "peak_temp_c": round_half_away(to_hundredths("max(temp_max_c)"), places=1),
    "total_rain_mm": rounded_sum("total_precipitation_mm", 1),
    "rainy_days": "count_if(is_rainy_day)",
    "avg_marketing_score": rounded_mean("weather_marketing_score", 2),
}


def summarize_week(
    weather: DataFrame, today: date, days_back: int = SUMMARY_LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate weather per city from ``days_back`` days before ``today``, highest score first.

    The default range covers eight dates, plus any future dates. Ties for the dominant category
    are broken alphabetically.
    """
    return (
        weather.filter(f"date >= {literal(today - timedelta(days_back))}")
        .groupBy("city")
        .agg(
            *named(
                week_start="min(date)",
                week_end="max(date)",
                **WEEKLY_AGGREGATES,
                dominant_category="mode(feels_like_category, true)",
            )
        )
        .orderBy(F.desc("avg_marketing_score"), "city")
    )


def find_extreme_days(weather: DataFrame, days: int = EXTREME_DAYS) -> DataFrame:
    """Return each city's best and worst rows by score. A row in both sets is labeled best.

    The sets are ranked separately because Spark applies a single rank limit within each task
    before the shuffle, which avoids skew from hot cities. The worst set starts with twice the
    required rows, which is enough to detect overlap with the best set.
    """
    tiebreakers = [
        "date",
        "pipeline_run_date",
        "temp_mean_c",
        "feels_like_category",
        "is_rainy_day",
    ]

    def select_top_n(n: int, score_order: str, tie_order: str) -> DataFrame:
        sort_exprs = [
            f"weather_marketing_score {score_order}",
            *(f"{col} {tie_order}" for col in tiebreakers),
        ]
        rank = f"row_number() OVER (PARTITION BY city ORDER BY {', '.join(sort_exprs)})"
        return weather.select(
            *CITY_DAY_KEY, "temp_mean_c", *DAILY_SIGNALS, *named(place=rank)
        ).filter(f"place <= {n}")

    best = select_top_n(days, "DESC", "ASC").selectExpr("*", "'Best' AS day_type")
    worst = (
        select_top_n(2 * days, "ASC", "DESC")
        .selectExpr(
            "*", "'Worst' AS day_type", "count(*) OVER (PARTITION BY city) AS seen"
        )
        .filter(f"place <= seen - {days}")
    )
    return (
        best.unionByName(worst.drop("seen"))
        .drop("place")
        .orderBy("city", "day_type", F.desc("weather_marketing_score"), "date")
    )


def compare_rainy_and_dry_days(weather: DataFrame) -> DataFrame:
    """Compute mean temperature, rainfall and score per city for dry and rainy days."""
    return (
        weather.groupBy("city", "is_rainy_day")
        .agg(
            *named(
                day_count="count(*)",
                avg_temp_c=rounded_mean("temp_mean_c", 1),
                avg_rain_mm=rounded_mean("total_precipitation_mm", 1),
                avg_marketing_score=rounded_mean("weather_marketing_score", 2),
            )
        )
        .orderBy("city", "is_rainy_day")
    )


def compute_score_trend(weather: DataFrame) -> DataFrame:
    """Return all rows sorted by city and date, with a trailing three-row average score per city.

    The window frame is row-based, so it spans date gaps and counts duplicate dates separately.
    """
    sort_cols = [
        "date",
        "pipeline_run_date",
        "weather_marketing_score",
        "temp_mean_c",
        "feels_like_category",
    ]
    num_slices = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = with_slice(
        weather.select("city", *sort_cols),
        ["city", *sort_cols],
        num_slices,
        TREND_WINDOW_ROWS - 1,
    )
    window_spec = f"PARTITION BY slice, city ORDER BY {', '.join(sort_cols)}, origin"
    frame = f"OVER ({window_spec} ROWS {TREND_WINDOW_ROWS - 1} PRECEDING)"
    return (
        with_lookback_rows(sliced, TREND_WINDOW_ROWS - 1, among="near_end")
        .select("slice", "ordinal.*", "is_lead_in")
        # Slices map to partitions in order, so the window and the output sort share one shuffle.
        .repartitionById(num_slices, "slice")
        .select(
            "*",
            *named(
                rolling_3d_avg_score=rounded_mean("weather_marketing_score", 2, frame)
            ),
        )
        .filter("NOT is_lead_in")
        .sortWithinPartitions("slice", "city", *sort_cols)
        .select(
            *CITY_DAY_KEY,
            "temp_mean_c",
            "feels_like_category",
            "weather_marketing_score",
            "rolling_3d_avg_score",
        )
    )


@job
def weekly_weather_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_STORED_DAY,
    days_back: int = SUMMARY_LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize each city's past week to show where weather may explain a drop in performance."""
    return summarize_week(read_table(spark, data_dir, WEATHER_DAILY), today, days_back)


@job
def best_worst_days(
    spark: SparkSession, data_dir: str, *, days: int = EXTREME_DAYS
) -> DataFrame:
    """List each city's best and worst days (default: three each) to compare with performance."""
    return find_extreme_days(read_table(spark, data_dir, WEATHER_DAILY), days)


@job
def rainy_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rainy and dry days for each city."""
    return compare_rainy_and_dry_days(read_table(spark, data_dir, WEATHER_DAILY))


@job
def rolling_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a three-row rolling average of each city's score."""
    return compute_score_trend(read_table(spark, data_dir, WEATHER_DAILY))
