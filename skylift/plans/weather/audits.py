"""Weather data quality audits: duplicates, revisions, missing hours and signal mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.dates import (
    extract_date_string,
    parse_iso_date,
    extract_local_hour,
)
from skylift.functions.numeric import exact_mean, exact_sum, to_hundredths
from skylift.functions.sql import evaluate_once
from skylift.operators.daily import with_signals
from skylift.operators.versions import keep_latest, version_struct
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, DAILY_SIGNALS, HOURLY_READINGS, WEATHER_DAILY
from skylift.sources.tables import read_table

_HOUR_COUNT_VARIABLES = {
    "temperature_hours": "temperature_2m",
    "precipitation_hours": "precipitation",
    "wind_hours": "windspeed_10m",
    "humidity_hours": "relativehumidity_2m",
}


def compute_duplicate_inflation(weather: DataFrame) -> DataFrame:
    """Compare each city's row count, rainfall and rainy days before and after deduplication."""
    compared_cols = ("temp_mean_c", "total_precipitation_mm", "weather_marketing_score")
    daily_stats = weather.groupBy(*CITY_DAY_KEY).agg(
        *named(
            copies="count(*)",
            conflicting=" OR ".join(
                f"min({name}) < max({name})" for name in compared_cols
            ),
            rain=f"sum({to_hundredths('total_precipitation_mm')})",
            rainy="count_if(is_rainy_day)",
            latest=f"max({version_struct(WEATHER_DAILY.columns, CITY_DAY_KEY, ['pipeline_run_date'])})",
        )
    )
    return daily_stats.groupBy("city").agg(
        *named(
            stored_rows="sum(copies)",
            distinct_days="count(*)",
            max_copies="max(copies)",
            conflicting_days="count_if(conflicting)",
            stored_rain_mm="sum(rain) / 100",
            current_rain_mm=exact_sum("latest.total_precipitation_mm"),
            stored_rainy_days="sum(rainy)",
            current_rainy_days="count_if(latest.is_rainy_day)",
        )
    )


def compute_revisions_by_age(weather: DataFrame) -> DataFrame:
    """Compare each day's earlier versions with its latest, grouped by city and age at load time."""
    versions = keep_latest(
        weather.select(*WEATHER_DAILY.columns), [*CITY_DAY_KEY, "pipeline_run_date"]
    )
    # Deduplication bounds each window partition to one row per run date.
    final_version = f"""max(struct(pipeline_run_date, temp_mean_c, {", ".join(DAILY_SIGNALS)}))
        OVER (PARTITION BY city, date)"""
    score_change = "abs(weather_marketing_score - final.weather_marketing_score)"
    return (
        versions.select("*", *named(final=final_version))
        .filter("pipeline_run_date < final.pipeline_run_date")
        .groupBy("city", *named(age_days="datediff(pipeline_run_date, date)"))
        .agg(
            *named(
                compared="count(*)",
                mean_temp_change=exact_mean("abs(temp_mean_c - final.temp_mean_c)"),
                mean_score_change=exact_mean(score_change),
                rain_flag_flips="count_if(is_rainy_day <> final.is_rainy_day)",
                category_flips="count_if(feels_like_category <> final.feels_like_category)",
            )
        )
    )


def compute_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Count the hours per city and day that have a reading, and a value for each variable.

    Hours are tracked in 24-bit masks, which avoids the row expansion of five distinct counts.
    """
    hour_masks = {
        "hours_present": "bit_or(hour_bit)",
        **{
            name: f"bit_or(IF({variable} IS NULL, 0, hour_bit))"
            for name, variable in _HOUR_COUNT_VARIABLES.items()
        },
    }
    deliveries = (
        readings.select(
            "*", *named(hour_bit=f"shiftleft(1, {extract_local_hour('time')})")
        )
        .filter("hour_bit IS NOT NULL")
        .groupBy("city", "received_at", *named(day=extract_date_string("time")))
        .agg(*named(readings="count(*)", **hour_masks))
        .select("*", *named(date=evaluate_once(parse_iso_date("day"))))
        .filter("date IS NOT NULL")
    )
    coverage = deliveries.groupBy(*CITY_DAY_KEY).agg(
        *named(
            readings="sum(readings)",
            deliveries="count(*)",
            **{name: f"bit_count(bit_or({name}))" for name in hour_masks},
        )
    )
    return coverage.select(
        "*", *named(is_complete=f"least({', '.join(_HOUR_COUNT_VARIABLES)}) = 24")
    )


def count_signal_mismatches(weather: DataFrame) -> DataFrame:
    """Count rows per city whose stored category, rain flag or score differs when recomputed."""
    stored = weather.withColumnsRenamed(
        {name: f"stored_{name}" for name in DAILY_SIGNALS}
    )
    category_mismatch, flag_mismatch, score_mismatch = (
        f"{name} <> stored_{name}" for name in DAILY_SIGNALS
    )
    any_mismatch = f"{category_mismatch} OR {flag_mismatch} OR {score_mismatch}"
    score_diff = to_hundredths(
        "abs(weather_marketing_score - stored_weather_marketing_score)"
    )
    return (
        with_signals(stored)
        .groupBy("city")
        .agg(
            *named(
                stored_rows="count(*)",
                wrong_categories=f"count_if({category_mismatch})",
                wrong_rain_flags=f"count_if({flag_mismatch})",
                wrong_scores=f"count_if({score_mismatch})",
                largest_score_gap=f"max({score_diff}) / 100",
                last_wrong_run=f"max(IF({any_mismatch}, pipeline_run_date, NULL))",
            )
        )
    )


@job
def append_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overlapping appends inflate each city's day counts and rainfall."""
    return compute_duplicate_inflation(read_table(spark, data_dir, WEATHER_DAILY))


@job
def provisional_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long daily records keep being revised, to help size the lookback window."""
    return compute_revisions_by_age(read_table(spark, data_dir, WEATHER_DAILY))


@job
def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with missing hours or variables, which understate stored wind and rainfall."""
    return compute_hourly_coverage(read_table(spark, data_dir, HOURLY_READINGS))


@job
def stored_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute category, rain flag and score, which are not verified when staged records load."""
    return count_signal_mismatches(read_table(spark, data_dir, WEATHER_DAILY))
