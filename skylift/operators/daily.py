"""Aggregate hourly weather readings into scored daily records.

Readings are first reduced to *daily totals*: min/max values, counts, and sums in whole hundredths.
The archive, the readings stream and the weather responses all share this logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skylift.functions import named
from skylift.functions.dates import extract_date_string, parse_iso_date
from skylift.functions.numeric import round_binary
from skylift.functions.sql import evaluate_once
from skylift.functions.weather import (
    DEFAULT_SCORE_RULE,
    ScoreRule,
    is_rainy,
    temperature_category,
)

MIN_MAX_AGGREGATES = {
    "temp_max_c": "max(temperature_2m)",
    "temp_min_c": "min(temperature_2m)",
    "max_windspeed_kmh": "max(windspeed_10m)",
}

# Sum hundredths as integer-valued doubles: exact, and an outlier can't overflow and fail the job.
ADDITIVE_AGGREGATES = {
    "readings": "count(*)",
    "temp_count": "count(temperature_2m)",
    "temp_sum": "sum(rint(temperature_2m * 100))",
    "rain_sum": "sum(rint(precipitation * 100))",
    "humidity_count": "count(relativehumidity_2m)",
    "humidity_sum": "sum(rint(relativehumidity_2m * 100))",
}


def aggregate_daily_totals(
    readings: DataFrame, key_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute totals and ``extra_aggs`` per ``key_cols`` and ``date``, without deduplicating.

    ``date`` is null for readings whose time doesn't start with a valid date. It is parsed after
    grouping, once per day instead of once per hour.
    """
    totals = readings.groupBy(*key_cols, *named(_day=extract_date_string("time"))).agg(
        *named(**MIN_MAX_AGGREGATES, **ADDITIVE_AGGREGATES, **extra_aggs)
    )
    return totals.select("*", *named(date=evaluate_once(parse_iso_date("_day")))).drop(
        "_day"
    )


def merge_partial_totals(totals: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge partial daily totals. The result exactly matches aggregating all readings at once."""
    merge_funcs = {
        name: MIN_MAX_AGGREGATES.get(name, "sum").partition("(")[0]
        for name in (*MIN_MAX_AGGREGATES, *ADDITIVE_AGGREGATES)
    }
    return totals.groupBy(*key_cols).agg(
        *named(**{name: f"{func}({name})" for name, func in merge_funcs.items()})
    )


def with_measures(totals: DataFrame) -> DataFrame:
    """Drop null dates and add rounded means and precipitation. Only precipitation defaults to 0."""
    return totals.filter("date IS NOT NULL").select(
        "*",
        *named(
            temp_mean_c=round_binary("try_divide(temp_sum / 100, temp_count)"),
            total_precipitation_mm="coalesce(rain_sum, 0D) / 100",
            mean_humidity_pct=round_binary(
                "try_divide(humidity_sum / 100, humidity_count)"
            ),
        ),
    )


def with_signals(
    daily_weather: DataFrame, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> DataFrame:
    """Add the temperature category, rain flag and score, derived from rounded daily measures."""
    score_expr = rule.score(
        "temp_mean_c", "total_precipitation_mm", "max_windspeed_kmh"
    )
    return (
        daily_weather.select("*", *named(_score=score_expr))
        .select(
            "*",
            *named(
                feels_like_category=temperature_category("temp_mean_c"),
                is_rainy_day=is_rainy("total_precipitation_mm"),
                weather_marketing_score=round_binary("_score"),
            ),
        )
        .drop("_score")
    )


def build_daily_scores(totals: DataFrame) -> DataFrame:
    """Convert daily totals into scored records for storage.

    Days without a temperature are dropped. Missing wind speed and humidity default to 0.
    """
    daily_weather = with_measures(totals.filter("temp_max_c IS NOT NULL"))
    return with_signals(
        daily_weather.fillna(0.0, ["max_windspeed_kmh", "mean_humidity_pct"])
    )
