"""Campaign performance segmented by weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.numeric import safe_divide
from skylift.operators.channels import MEASURE_SUMS, with_cost_per_conversion
from skylift.operators.joins import join_lookup
from skylift.operators.local_weather import with_weather
from skylift.operators.ranking import EXTREME_DAYS, with_day_ranks
from skylift.operators.versions import get_latest_weather
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, DAILY_SIGNALS, SOURCE_KEY
from skylift.sources.tables import read_campaigns_and_weather


def join_campaigns_with_weather(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each campaign row once with its daily weather, null if nationwide or unmatched."""
    return with_weather(campaigns, weather).select(
        *campaigns.columns, "temp_mean_c", "total_precipitation_mm", *DAILY_SIGNALS
    )


def compute_rain_lift(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare rainy and dry conversion rates per channel. A ratio below 1 is a negative lift."""
    valid_campaigns = campaigns.filter("clicks IS NOT NULL AND conversions IS NOT NULL")
    by_channel = with_weather(valid_campaigns, weather, "inner").groupBy(*SOURCE_KEY)
    return by_channel.agg(
        *named(
            rainy_clicks="sum(IF(is_rainy_day, clicks, 0))",
            rainy_conversions="sum(IF(is_rainy_day, conversions, 0))",
            dry_clicks="sum(IF(is_rainy_day, 0, clicks))",
            dry_conversions="sum(IF(is_rainy_day, 0, conversions))",
        )
    ).select(
        "*",
        *named(
            rainy_rate=safe_divide("rainy_conversions", "rainy_clicks"),
            dry_rate=safe_divide("dry_conversions", "dry_clicks"),
            rate_ratio=safe_divide("rainy_rate", "dry_rate"),
        ),
    )


def aggregate_by_temperature(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate by channel and temperature category; rows without weather are ``Unknown``."""
    # count(DISTINCT) would shuffle a row per day. The date range bounds this set, which skips nulls.
    distinct_date_count = "size(collect_set(date)) + int(bool_or(date IS NULL))"
    segments = (
        with_weather(campaigns, weather, by_month=True)
        .groupBy(
            *SOURCE_KEY,
            "city",
            *named(segment="coalesce(feels_like_category, 'Unknown')"),
        )
        .agg(*named(market_days=distinct_date_count, **MEASURE_SUMS))
        .groupBy(*SOURCE_KEY, "segment")
        .agg(*named(market_days="sum(market_days)", **MEASURE_SUMS))
    )
    share = safe_divide(
        "conversions", "sum(conversions) OVER (PARTITION BY brand, channel)"
    )
    return with_cost_per_conversion(segments).select(
        "*", *named(conversion_share=share)
    )


def aggregate_by_day_type(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate by brand, city and the city's weather day type (Best, Worst or Other)."""
    day_type = f"""CASE
        WHEN rank_best <= {EXTREME_DAYS} THEN 'Best'
        WHEN rank_worst <= {EXTREME_DAYS} THEN 'Worst' ELSE 'Other' END"""
    classified_days = with_day_ranks(get_latest_weather(weather)).select(
        *CITY_DAY_KEY, *named(day_type=day_type)
    )
    daily_totals = campaigns.groupBy("brand", *CITY_DAY_KEY).agg(*named(**MEASURE_SUMS))
    return (
        join_lookup(daily_totals, classified_days, CITY_DAY_KEY, "inner")
        .groupBy("brand", "city", "day_type")
        .agg(*named(day_count="count(*)", **MEASURE_SUMS))
        .select("*", *named(conversion_rate=safe_divide("conversions", "clicks")))
        .drop("impressions")
    )


@job
def weather_campaign_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every campaign row with local weather for ad hoc analysis."""
    return join_campaigns_with_weather(*read_campaigns_and_weather(spark, data_dir))


@job
def rain_performance_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much better or worse each channel converts when it rains."""
    return compute_rain_lift(*read_campaigns_and_weather(spark, data_dir))


@job
def temperature_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each channel's performance by cold, mild, warm and hot days."""
    return aggregate_by_temperature(*read_campaigns_and_weather(spark, data_dir))


@job
def best_worst_day_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's performance on a city's best and worst weather days with other days."""
    return aggregate_by_day_type(*read_campaigns_and_weather(spark, data_dir))
