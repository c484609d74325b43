"""Humidity imputation for days without a measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from skylift.functions import literal, named
from skylift.operators.channels import mark_derived
from skylift.operators.joins import join_lookup
from skylift.operators.regression import LinearModel
from skylift.operators.versions import get_latest_weather
from skylift.plans.models.holdout import IS_HELD_OUT
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, WEATHER_DAILY
from skylift.session import materialize
from skylift.sources.tables import read_table

FEATURES = {
    "temp": "temp_mean_c",
    "wet": "IF(total_precipitation_mm > 0, 1D, 0D)",
    "rain": "log1p(greatest(total_precipitation_mm, 0))",
}
MODEL = LinearModel(list(FEATURES), target="humidity")

# L2 penalty with the weight of one observation, just enough to fit when a feature is constant.
RIDGE = 1


def _global_fit_subquery(city_stats: DataFrame) -> Column:
    """Build a scalar subquery returning a struct of the global means and pooled slopes."""
    pooled = city_stats.agg(
        *named(
            **{
                mean: f"sum(total_weight * {mean}) / sum(total_weight)"
                for mean in MODEL.means
            }
        ),
        *named(
            **{m: f"sum({m})" for m in (*MODEL.feature_moments, *MODEL.target_moments)}
        ),
    )
    return (
        MODEL.with_slopes(pooled, penalty=literal(RIDGE))
        .selectExpr("struct(*)")
        .scalar()
    )


def impute_humidity(weather: DataFrame) -> DataFrame:
    """Estimate humidity for ``missing`` days and, for evaluation, ``held_out`` days.

    Each estimate is the city's mean humidity, adjusted for the day's deviation from the city's
    mean temperature and precipitation. Slopes are pooled across cities. Cities without training
    data fall back to the global means.
    """
    role = f"""CASE WHEN coalesce(mean_humidity_pct, 0) = 0 THEN 'missing'
        WHEN {IS_HELD_OUT} THEN 'held_out' ELSE 'training' END"""
    daily_features = materialize(
        get_latest_weather(weather).select(
            *CITY_DAY_KEY, *named(role=role, humidity="mean_humidity_pct", **FEATURES)
        )
    )
    city_stats = MODEL.summarize(daily_features.filter("role = 'training'"), ["city"])
    means = [f"coalesce({mean}, overall.{mean}) AS {mean}" for mean in MODEL.means]
    estimate_expr = f"least(greatest(mean_humidity + {MODEL.shift}, 0), 100)"
    estimates = (
        join_lookup(
            daily_features.filter("role <> 'training'"),
            city_stats.select("city", *MODEL.means),
            ["city"],
        )
        .withColumn("overall", _global_fit_subquery(city_stats))
        .selectExpr(*daily_features.columns, *means, "overall.slopes")
        .select(
            *CITY_DAY_KEY,
            "role",
            *named(
                mean_humidity_pct="humidity",
                baseline_pct="mean_humidity",
                estimated_pct=f"IF(mean_humidity IS NULL, NULL, {estimate_expr})",
            ),
        )
    )
    return mark_derived(
        estimates, "estimated_pct", "estimated from temperature and rain"
    )


@job
def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute humidity where it is 0 or null, and predict it for holdout days with known values."""
    return impute_humidity(read_table(spark, data_dir, WEATHER_DAILY))
