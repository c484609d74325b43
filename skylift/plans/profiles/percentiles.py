"""Approximate percentiles. Each group's sketch has a bounded size regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.numeric import safe_divide
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, HOURLY_READINGS, SOURCE_KEY
from skylift.sources.tables import read_table

# percentile_approx returns an input value with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 1000


def _percentile_exprs(prefix: str, column: str, *percents: int) -> dict[str, str]:
    """Build percentile aggregates named like ``temp_p05``. Spark computes their sketch once."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    percentiles = f"percentile_approx({column}, array({fractions}), {ACCURACY})"
    return {
        f"{prefix}_p{percent:02}": f"{percentiles}[{i}]"
        for i, percent in enumerate(percents)
    }


def compute_weather_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of hourly temperature and wind speed per city."""
    return readings.groupBy("city").agg(
        *named(
            temp_readings="count(temperature_2m)",
            **_percentile_exprs("temp", "temperature_2m", 5, 50, 95),
            wind_readings="count(windspeed_10m)",
            **_percentile_exprs("wind", "windspeed_10m", 50, 95),
        )
    )


def compute_cost_percentiles(campaigns: DataFrame) -> DataFrame:
    """Compute percentiles of daily campaign cost per conversion, by brand and paid channel."""
    costs = campaigns.filter("spend IS NOT NULL AND conversions > 0").select(
        *SOURCE_KEY, *named(cost=safe_divide("spend", "conversions"))
    )
    return costs.groupBy(*SOURCE_KEY).agg(
        *named(observations="count(*)", **_percentile_exprs("cost", "cost", 10, 50, 90))
    )


@job
def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and wind percentiles per city to validate the score thresholds."""
    return compute_weather_percentiles(read_table(spark, data_dir, HOURLY_READINGS))


@job
def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, median and p90 daily cost per conversion for each channel."""
    return compute_cost_percentiles(read_table(spark, data_dir, CAMPAIGN_DAILY))
