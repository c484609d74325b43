"""Enrich campaign results with weather data by city and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylift.functions import named
from skylift.operators.joins import join_lookup
from skylift.operators.versions import get_latest_weather
from skylift.schemas import CITY_DAY_KEY

# The conversion rate is only defined for rows matching this predicate.
HAS_CONVERSION_RATE = "clicks > 0 AND conversions IS NOT NULL"


def with_weather(
    df: DataFrame, weather: DataFrame, how: str = "left", *, by_month: bool = False
) -> DataFrame:
    """Add the latest weather record for each row's city and date. City names must match exactly.

    The weather is deduplicated by key first, so the join never fans out. To limit skew, a hot city
    is distributed by date, a single hot date is split across tasks, and nationwide rows (null
    city) are salted by campaign.

    A left join with ``by_month`` returns the same rows but keeps each city-month in one task unless
    it is skewed. Partial aggregation by city then stays effective at any partition count.
    """
    null_salt = (
        "campaign_id" if "campaign_id" in df.columns and how != "inner" else None
    )
    if not by_month:
        return join_lookup(
            df, get_latest_weather(weather), CITY_DAY_KEY, how, null_salt
        )
    if how != "left":
        raise ValueError("Only a left join can go by month")
    return _join_by_month(df, get_latest_weather(weather), null_salt)


def _join_by_month(
    df: DataFrame, daily_weather: DataFrame, null_salt: str | None
) -> DataFrame:
    """Join on city and month, then look up each row's date in maps of at most 31 entries."""
    month = named(_month="trunc(date, 'month')")
    weather_cols = [name for name in daily_weather.columns if name not in CITY_DAY_KEY]
    # Use one map per column so that Spark can prune unused maps before building and shuffling them.
    map_aggs = {
        name: f"map_from_entries(collect_list(struct(date, {name})))"
        for name in weather_cols
    }
    monthly_weather = (
        daily_weather.filter("date IS NOT NULL")
        .groupBy("city", *month)
        .agg(*named(**map_aggs))
    )
    joined = join_lookup(
        df.select("*", *month), monthly_weather, ["city", "_month"], null_salt=null_salt
    )
    daily_values = {name: F.try_element_at(name, "date") for name in weather_cols}
    return joined.withColumns(daily_values).drop("_month")


def market_days(campaigns: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum clicks and conversions per key, city and date for rows with a city and a defined rate."""
    eligible = campaigns.filter(f"city IS NOT NULL AND {HAS_CONVERSION_RATE}")
    return eligible.groupBy(*key_cols, *CITY_DAY_KEY).agg(
        *named(clicks="sum(clicks)", conversions="sum(conversions)")
    )
