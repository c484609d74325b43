"""Jobs that merge the nightly feeds and publish reports from the merged tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_FEED_DAY
from skylift.functions import named
from skylift.functions.dates import in_last_days
from skylift.functions.numeric import exact_mean
from skylift.operators.channels import MEASURE_SUMS, with_cost_per_conversion
from skylift.operators.local_weather import with_weather
from skylift.plans.loads.campaign_loads import campaign_nightly_merge
from skylift.plans.loads.maintenance import deduplicate_table
from skylift.plans.loads.weather_loads import upsert_daily_weather
from skylift.plans.weather.reports import (
    find_extreme_days,
    compare_rainy_and_dry_days,
    compute_score_trend,
    summarize_week,
)
from skylift.registry import job
from skylift.schemas import CAMPAIGN_MEASURES, SOURCE_KEY, WEATHER_DAILY
from skylift.session import run_concurrently
from skylift.sources.warehouse import Warehouse


def summarize_channels_with_weather(
    campaigns: DataFrame, weather: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each channel's campaign metrics and local weather over the last seven days."""
    week_filter = in_last_days(as_of, 7)
    weather_aggs = {
        "rows_with_weather": "count(is_rainy_day)",
        "rainy_rows": "count_if(is_rainy_day)",
        "avg_score": exact_mean("weather_marketing_score"),
    }
    totals = (
        with_weather(campaigns.filter(week_filter), weather.filter(week_filter))
        .groupBy(*SOURCE_KEY)
        .agg(*named(**MEASURE_SUMS, **weather_aggs))
    )
    return with_cost_per_conversion(totals).select(
        *SOURCE_KEY, *CAMPAIGN_MEASURES, "cost_per_conversion", *weather_aggs
    )


@job
def nightly_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_FEED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge the weather and campaign feeds, then publish the ``channel_weather`` view.

    If either merge fails, the view still shows the last successful refresh. Rerunning is safe.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    campaigns, weather = run_concurrently(
        spark,
        lambda: campaign_nightly_merge(spark, data_dir, warehouse=warehouse),
        lambda: upsert_daily_weather(spark, data_dir, warehouse=warehouse),
    )
    return warehouse.publish(
        "channel_weather", summarize_channels_with_weather(campaigns, weather, as_of)
    )


@job
def refresh_and_publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_FEED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the staged records, deduplicate and write the four weather reports as tables.

    Returns the weekly summary.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    upsert_daily_weather(spark, data_dir, warehouse=warehouse)
    table = warehouse.table(WEATHER_DAILY)
    deduplicate_table(table)
    weather = table.read()
    summary, *_ = run_concurrently(
        spark,
        lambda: warehouse.save(
            "weekly_weather_summary", summarize_week(weather, today)
        ),
        lambda: warehouse.save("best_worst_days", find_extreme_days(weather)),
        lambda: warehouse.save("rainy_day_impact", compare_rainy_and_dry_days(weather)),
        lambda: warehouse.save("rolling_score_trend", compute_score_trend(weather)),
    )
    return summary
