"""Regression models of conversion rate on the three weather score penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import literal, named
from skylift.functions.weather import DEFAULT_SCORE_RULE
from skylift.operators.joins import join_lookup
from skylift.operators.local_weather import (
    HAS_CONVERSION_RATE,
    market_days,
    with_weather,
)
from skylift.operators.regression import LinearModel
from skylift.plans.models.holdout import IS_HELD_OUT
from skylift.registry import job
from skylift.schemas import SOURCE_KEY
from skylift.sources.tables import read_campaigns_and_weather

PENALTIES = {
    "temp": DEFAULT_SCORE_RULE.temperature_penalty("temp_mean_c"),
    "rain": DEFAULT_SCORE_RULE.rain_penalty("total_precipitation_mm"),
    "wind": DEFAULT_SCORE_RULE.wind_penalty("max_windspeed_kmh"),
}
MODEL = LinearModel(list(PENALTIES), target="rate")

CALIBRATION_RIDGE = 0.01

# Encodes the prior that one penalty point changes a brand's conversion rate by about 10%.
RATE_MODEL_RIDGE = 100


def _with_penalties(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather penalties and conversion ``rate``, dropping rows without weather data."""
    matched = with_weather(df, weather, "inner")
    return matched.select(*df.columns, *named(rate="conversions / clicks", **PENALTIES))


def calibrate_weights(
    campaigns: DataFrame, weather: DataFrame, ridge: float = CALIBRATION_RIDGE
) -> DataFrame:
    """Fit a click-weighted ridge regression of conversion rate on the penalties for each brand."""
    if ridge <= 0:
        raise ValueError("The ridge penalty must be positive")
    observations = _with_penalties(campaigns.filter(HAS_CONVERSION_RATE), weather)
    brand_stats = MODEL.summarize(
        observations, ["brand"], weight="clicks", observations="count(*)"
    )
    weights = {
        f"{name}_weight": f"slopes[{index}]"
        for index, name in enumerate(MODEL.features)
    }
    return MODEL.with_slopes(
        brand_stats, penalty=f"{literal(ridge)} * total_weight"
    ).select("brand", "observations", *named(intercept=MODEL.intercept, **weights))


def fit_rate_models(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit one model per channel, with its own ``baseline_rate`` and brand-level weather slopes.

    Weather affects customers regardless of channel, so a brand's channels share relative slopes
    and pool their statistics, weighted by conversions.
    """
    observations = _with_penalties(campaigns.filter(HAS_CONVERSION_RATE), weather)
    channel_stats = MODEL.summarize(
        observations,
        SOURCE_KEY,
        weight="clicks",
        baseline_rate="sum(conversions) / sum(clicks)",
    )
    channel_columns = [*SOURCE_KEY, "baseline_rate", *MODEL.means]
    brand_window = "OVER (PARTITION BY brand)"
    pooled = channel_stats.select(
        *channel_columns,
        *named(
            **{
                m: f"sum(baseline_rate * {m}) {brand_window}"
                for m in MODEL.feature_moments
            }
        ),
        *named(**{m: f"sum({m}) {brand_window}" for m in MODEL.target_moments}),
    )
    return MODEL.with_slopes(pooled, penalty=literal(RATE_MODEL_RIDGE)).select(
        *channel_columns, "slopes"
    )


def predict_rates(daily: DataFrame, weather: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``baseline_rate`` and ``predicted_rate`` to the market days with weather and a model."""
    return join_lookup(
        _with_penalties(daily, weather), models, SOURCE_KEY, "inner"
    ).select(
        *daily.columns,
        "baseline_rate",
        *named(predicted_rate=f"baseline_rate * greatest(1 + {MODEL.shift}, 0)"),
    )


def predict_holdout_rates(campaigns: DataFrame, weather: DataFrame) -> DataFrame:
    """Predict conversion rates for the holdout days using models fitted on all other days."""
    models = fit_rate_models(campaigns.filter(f"NOT {IS_HELD_OUT}"), weather)
    return predict_rates(
        market_days(campaigns.filter(IS_HELD_OUT), SOURCE_KEY), weather, models
    )


@job
def score_weight_calibration(
    spark: SparkSession, data_dir: str, *, ridge: float = CALIBRATION_RIDGE
) -> DataFrame:
    """Estimate the per-point effect of each weather penalty on each brand's conversion rate."""
    return calibrate_weights(*read_campaigns_and_weather(spark, data_dir), ridge)


@job
def conversion_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion rates from the weather for the holdout set."""
    return predict_holdout_rates(*read_campaigns_and_weather(spark, data_dir))
