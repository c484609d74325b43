"""Weather join coverage and diagnostics for unmatched campaign rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.text import normalize_name
from skylift.operators.channels import MEASURE_SUMS
from skylift.operators.joins import join_lookup
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, CITY_DAY_KEY, LOCATIONS
from skylift.sources.tables import read_campaigns_and_weather, read_table

_SUMS = {name: MEASURE_SUMS[name] for name in ("spend", "conversions")}


def compute_match_coverage(
    campaigns: DataFrame, weather: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate by brand and reason: no_city, matched, missing_day, misspelled_city, unknown_city.

    Only the weather join runs at row level. Names are compared after aggregating by brand and city.
    """
    weather_keys = weather.selectExpr(*CITY_DAY_KEY, "true AS matched").distinct()
    markets = (
        join_lookup(campaigns, weather_keys, CITY_DAY_KEY, null_salt="campaign_id")
        .groupBy("brand", "city", "matched")
        .agg(*named(row_count="count(*)", **_SUMS, spelling=normalize_name("city")))
    )
    configured_cities = locations.selectExpr("city", "true AS configured")
    normalized_names = locations.select(
        *named(spelling=normalize_name("city"), resembles="true")
    ).distinct()
    reason = """CASE
        WHEN city IS NULL THEN 'no_city' WHEN matched THEN 'matched'
        WHEN configured THEN 'missing_day' WHEN resembles THEN 'misspelled_city'
        ELSE 'unknown_city' END"""
    return (
        join_lookup(
            join_lookup(markets, configured_cities, ["city"]),
            normalized_names,
            ["spelling"],
        )
        .groupBy("brand", *named(reason=reason))
        .agg(*named(row_count="sum(row_count)", cities="count(city)", **_SUMS))
        .select(
            "*",
            *named(row_share="row_count / sum(row_count) OVER (PARTITION BY brand)"),
        )
    )


def suggest_city_corrections(campaigns: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each brand's city names that match a location only after normalizing case and spacing.

    ``configured_city`` is null when several locations match, since a guess could join the wrong
    city's weather.
    """
    markets = campaigns.groupBy("brand", "city").agg(
        *named(
            row_count="count(*)",
            **_SUMS,
            last_seen="max(date)",
            spelling=normalize_name("city"),
        )
    )
    normalized_names = locations.groupBy(*named(spelling=normalize_name("city"))).agg(
        *named(
            candidates="count(*)", configured_city="IF(count(*) = 1, min(city), NULL)"
        )
    )
    unmatched_markets = join_lookup(
        markets, locations.select("city"), ["city"], "left_anti"
    )
    return join_lookup(
        unmatched_markets, normalized_names, ["spelling"], "inner"
    ).select(
        "brand",
        "city",
        "configured_city",
        "candidates",
        "row_count",
        *_SUMS,
        "last_seen",
    )


@job
def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each brand's activity has no matching weather, and why."""
    campaigns, weather = read_campaigns_and_weather(spark, data_dir)
    return compute_match_coverage(
        campaigns, weather, read_table(spark, data_dir, LOCATIONS)
    )


@job
def city_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the misspelled city names that each brand should correct to match the weather data."""
    campaigns = read_table(spark, data_dir, CAMPAIGN_DAILY)
    return suggest_city_corrections(campaigns, read_table(spark, data_dir, LOCATIONS))
