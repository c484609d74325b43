"""Correlations between weather and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.numeric import correlation, safe_divide
from skylift.operators.joins import join_lookup
from skylift.operators.local_weather import market_days, with_weather
from skylift.operators.versions import get_latest_weather
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, SOURCE_KEY
from skylift.sources.tables import read_campaigns_and_weather

MAX_LAG_DAYS = 3
LAGGED_MEASURES = ["temp_mean_c", "total_precipitation_mm", "weather_marketing_score"]


def compute_score_correlation(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate daily city-level conversions with the same day's weather score, per channel."""
    daily_conversions = campaigns.groupBy(*SOURCE_KEY, *CITY_DAY_KEY).agg(
        *named(conversions="sum(conversions)")
    )
    pairs = with_weather(daily_conversions, weather).select(
        *SOURCE_KEY,
        *named(
            x="IF(conversions IS NULL, NULL, weather_marketing_score)",
            y="IF(weather_marketing_score IS NULL, NULL, conversions)",
        ),
    )
    return pairs.groupBy(*SOURCE_KEY).agg(
        *named(observations="count(x)", correlation=correlation("x", "y"))
    )


def compute_lagged_correlations(
    campaigns: DataFrame, weather: DataFrame, longest_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate conversion rates with lagged weather, per brand, lag and measure.

    The lags are exploded on the smaller weather side, so a single join covers all of them.
    """
    rates = market_days(campaigns, ["brand"]).select(
        "brand", *CITY_DAY_KEY, *named(rate=safe_divide("conversions", "clicks"))
    )
    lagged_weather = (
        get_latest_weather(weather)
        .selectExpr("*", f"explode(sequence(0, {longest_lag_days})) AS lag_days")
        .selectExpr("city", "date + lag_days AS date", "lag_days", *LAGGED_MEASURES)
    )
    correlations = {
        measure: correlation(measure, "rate") for measure in LAGGED_MEASURES
    }
    return (
        join_lookup(rates, lagged_weather, CITY_DAY_KEY, "inner")
        .groupBy("brand", "lag_days")
        .agg(*named(observations="count(*)", **correlations))
        .unpivot(
            ["brand", "lag_days", "observations"],
            LAGGED_MEASURES,
            "measure",
            "correlation",
        )
        .select("brand", "lag_days", "measure", "observations", "correlation")
    )


@job
def weather_performance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each channel's conversions correlate with the local weather score."""
    return compute_score_correlation(*read_campaigns_and_weather(spark, data_dir))


@job
def lagged_weather_correlation(
    spark: SparkSession, data_dir: str, *, longest_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each brand's conversion rate with each weather measure at each lag."""
    return compute_lagged_correlations(
        *read_campaigns_and_weather(spark, data_dir), longest_lag_days
    )
