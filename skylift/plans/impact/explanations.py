"""Weather context for this week's changes in campaign performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import named
from skylift.functions.dates import in_last_days
from skylift.functions.metrics import change_pct, trend
from skylift.functions.numeric import exact_mean, to_hundredths, safe_divide
from skylift.operators.channels import (
    BASELINE_WEEKS,
    prior_weeks_window,
    select_largest_deviation,
    week_over_week_totals,
    weekly_totals,
    with_baseline,
)
from skylift.operators.joins import join_lookup
from skylift.operators.local_weather import with_weather
from skylift.operators.versions import get_latest_weather
from skylift.registry import job
from skylift.schemas import SOURCE_KEY
from skylift.sources.tables import read_campaigns_and_weather


def find_market_dips(
    campaigns: DataFrame, weather: DataFrame, as_of: date
) -> DataFrame:
    """Return each brand's cities whose conversions are down, with both weeks' weather scores."""
    dips = week_over_week_totals(
        campaigns.filter("city IS NOT NULL"), as_of, ["brand", "city"]
    ).filter(f"{trend('conversions', 'prior_conversions')} = 'down'")
    is_this_week = in_last_days(as_of, 7)
    scores = (
        get_latest_weather(weather.filter(in_last_days(as_of, 14)))
        .groupBy("city")
        .agg(
            *named(
                avg_score=exact_mean(
                    f"IF({is_this_week}, weather_marketing_score, NULL)"
                ),
                prior_avg_score=exact_mean(
                    f"IF({is_this_week}, NULL, weather_marketing_score)"
                ),
            )
        )
    )
    return join_lookup(dips, scores, ["city"]).selectExpr(
        "brand",
        "city",
        "conversions",
        "prior_conversions",
        f"{change_pct('conversions', 'prior_conversions')} AS change_pct",
        "avg_score",
        "prior_avg_score",
        "avg_score < prior_avg_score AS weather_worse",
    )


def compute_focus_with_weather(
    campaigns: DataFrame, weather: DataFrame, as_of: date
) -> DataFrame:
    """Return each brand's callout channel with weather metrics for this week and the baseline.

    Weather is aggregated together with conversions, so the campaigns are scanned only once.
    """
    num_weeks = 1 + BASELINE_WEEKS
    weekly = weekly_totals(
        with_weather(campaigns, weather.filter(in_last_days(as_of, 7 * num_weeks))),
        as_of,
        num_weeks,
        score_total=f"sum({to_hundredths('weather_marketing_score')})",
        rainy_rows="count_if(is_rainy_day)",
        matched_rows="count(is_rainy_day)",
    ).drop("spend", "impressions", "clicks")
    baseline_window = prior_weeks_window()
    baseline_rows = f"sum(matched_rows) {baseline_window}"
    weather_metrics = {
        "avg_score": safe_divide("score_total", "100 * matched_rows"),
        "rainy_share": safe_divide("rainy_rows", "matched_rows"),
        "baseline_avg_score": safe_divide(
            f"sum(score_total) {baseline_window}", f"100 * {baseline_rows}"
        ),
        "baseline_rainy_share": safe_divide(
            f"sum(rainy_rows) {baseline_window}", baseline_rows
        ),
    }
    latest_week = with_baseline(weekly.select("*", *named(**weather_metrics))).filter(
        "weeks_ago = 0"
    )
    return select_largest_deviation(latest_week).select(
        *SOURCE_KEY, "deviation", *weather_metrics
    )


@job
def market_dips_with_weather(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """List cities where a brand's conversions fell this week, and whether the weather worsened."""
    return find_market_dips(*read_campaigns_and_weather(spark, data_dir), as_of)


@job
def focus_weather_context(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Show whether a change in the weather could explain each brand's callout."""
    return compute_focus_with_weather(
        *read_campaigns_and_weather(spark, data_dir), as_of
    )
