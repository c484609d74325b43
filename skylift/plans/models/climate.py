"""Cluster cities by climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.numeric import exact_mean
from skylift.operators.clustering import with_segments
from skylift.operators.slices import range_partition_into_slices, with_global_position
from skylift.operators.versions import get_latest_weather
from skylift.registry import job
from skylift.schemas import WEATHER_DAILY
from skylift.session import materialize
from skylift.sources.tables import read_table

# Wind and humidity are stored as 0 when they weren't measured.
CLIMATE_FEATURES = {
    "avg_temp_c": exact_mean("temp_mean_c"),
    "rainy_share": "count_if(is_rainy_day) / count(*)",
    "avg_wind_kmh": exact_mean("nullif(max_windspeed_kmh, 0)"),
    "avg_humidity_pct": exact_mean("nullif(mean_humidity_pct, 0)"),
}


def climate_profiles(weather: DataFrame) -> DataFrame:
    """Compute the four climate features per city, dropping cities with any missing feature."""
    return (
        get_latest_weather(weather)
        .groupBy("city")
        .agg(*named(**CLIMATE_FEATURES))
        .dropna()
    )


def _scaled_feature_exprs(profiles: DataFrame) -> dict[str, str]:
    """Build expressions that scale each feature to unit variance. Constant features become 0."""
    stddevs = profiles.selectExpr(
        *(
            f"IF(min({feature}) < max({feature}), stddev_pop({feature}), NULL)"
            for feature in CLIMATE_FEATURES
        )
    ).first()
    return {
        f"scaled_{feature}": f"{feature} / {stddev!r}D" if stddev else "0D"
        for feature, stddev in zip(CLIMATE_FEATURES, stddevs, strict=True)
    }


def segment_climates(profiles: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster the cities and add each city's ``segment``.

    Clusters are initialized from equal-frequency temperature bins, the grouping the categories
    represent, so the segments fit at least as well as grouping by temperature alone.
    """
    ranked = materialize(
        with_global_position(
            range_partition_into_slices(profiles, ["avg_temp_c", "city"])
        )
    )
    bin_size, remainder = divmod(ranked.count(), segments)
    bin_expr = f"int(greatest(position div {bin_size + 1}, (position - {remainder}) div {max(bin_size, 1)}))"
    features = _scaled_feature_exprs(ranked)
    segmented = with_segments(
        ranked.select("*", *named(**features)), list(features), bin_expr, segments
    )
    return segmented.select(*profiles.columns, "segment")


@job
def city_climate_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Cluster cities by temperature, rain, wind and humidity to plan campaigns by climate."""
    return segment_climates(
        climate_profiles(read_table(spark, data_dir, WEATHER_DAILY)), segments
    )
