"""Historical weather analyses, using the latest record for each city and date.

Deduplication leaves each city at most one row per date, so windows partitioned by city are safe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import literal, named
from skylift.functions.dates import in_last_days, weeks_ago
from skylift.functions.metrics import label_by_sign
from skylift.functions.numeric import (
    exact_mean,
    exact_sum,
    to_hundredths,
    safe_divide,
    rounded_mean,
)
from skylift.functions.weather import ScoreRule
from skylift.operators.ranking import with_day_ranks, with_score_rank
from skylift.operators.versions import get_latest_weather
from skylift.plans.weather.reports import WEEKLY_AGGREGATES
from skylift.registry import job
from skylift.schemas import CITY_DAY_KEY, WEATHER_DAILY
from skylift.session import materialize
from skylift.sources.tables import read_table

# Stored scores peak at 23 degrees Celsius. This rule treats the whole comfortable range as ideal.
PLATEAU_RULE = ScoreRule(ideal_from_c=18, ideal_to_c=28)


def _read_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_weather(read_table(spark, data_dir, WEATHER_DAILY))


def rank_cities_by_week(days: DataFrame, as_of: date) -> DataFrame:
    """Return one row per city and week with its score rank and week-over-week rank change."""
    weekly_stats = materialize(
        days.filter(f"date <= {literal(as_of)}")
        .groupBy("city", *named(weeks_ago=weeks_ago(as_of)))
        .agg(*named(day_count="count(*)", **WEEKLY_AGGREGATES))
        .drop("peak_temp_c")
    )
    prev_week_window = (
        "PARTITION BY city ORDER BY weeks_ago RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    )
    return with_score_rank(
        weekly_stats, "avg_marketing_score", "market_rank", ["weeks_ago"]
    ).select(
        *weekly_stats.columns,
        "market_rank",
        *named(
            places_gained=f"max(market_rank) OVER ({prev_week_window}) - market_rank"
        ),
    )


def compute_score_slopes(days: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Compute the least-squares slope of each city's score, in points per day.

    The sums use integer arithmetic, so the sign is exact and a constant score has slope 0.
    """
    points = days.filter(in_last_days(as_of, lookback_days)).select(
        "*",
        *named(
            x=f"datediff(date, {literal(as_of)})",
            y=to_hundredths("weather_marketing_score"),
        ),
    )
    numerator = "count(*) * sum(x * y) - sum(x) * sum(y)"
    slopes = points.groupBy("city").agg(
        *named(
            day_count="count(*)",
            avg_score=exact_mean("weather_marketing_score"),
            slope=safe_divide(
                numerator, "100 * (count(*) * sum(bigint(x) * x) - sum(x) * sum(x))"
            ),
        )
    )
    direction = label_by_sign(
        "slope", positive="improving", negative="worsening", zero="steady"
    )
    return slopes.select("*", *named(direction=direction))


def find_rain_spells(days: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive rainy days. A dry or missing day ends a spell."""
    # Gaps and islands: date minus row number is constant across consecutive dates.
    spell_id = "unix_date(date) - row_number() OVER (PARTITION BY city ORDER BY date)"
    return (
        days.filter("is_rainy_day")
        .select("*", *named(spell=spell_id))
        .groupBy("city", "spell")
        .agg(
            *named(
                start_date="min(date)",
                end_date="max(date)",
                day_count="int(count(*))",
                total_rain_mm=exact_sum("total_precipitation_mm"),
                avg_score=exact_mean("weather_marketing_score"),
            )
        )
        .drop("spell")
    )


def rescore_cities(days: DataFrame, rule: ScoreRule) -> DataFrame:
    """Return each city's mean score and rank, both as stored and recomputed with ``rule``."""
    input_cols = ("temp_mean_c", "total_precipitation_mm", "max_windspeed_kmh")
    score = rule.score(*(f"CAST({name} AS DECIMAL(12, 2))" for name in input_cols))
    city_scores = materialize(
        days.groupBy("city").agg(
            *named(
                day_count="count(*)",
                stored_score=rounded_mean("weather_marketing_score", 2),
                new_score=f"double(round(sum({score}) / count(*), 2))",
            )
        )
    )
    ranked = with_score_rank(city_scores, "stored_score", "stored_rank")
    return with_score_rank(ranked, "new_score", "new_rank").select(
        *city_scores.columns, "stored_rank", "new_rank"
    )


@job
def rank_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's days by score in both descending and ascending order."""
    scores = _read_latest_weather(spark, data_dir).select(
        *CITY_DAY_KEY, "weather_marketing_score"
    )
    return with_day_ranks(scores)


@job
def weekly_summary_history(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Summarize weather history by city and week, including changes in market rank."""
    return rank_cities_by_week(_read_latest_weather(spark, data_dir), as_of)


@job
def score_trend_direction(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY, days: int = 30
) -> DataFrame:
    """Report whether each city's score is trending up or down (default: last 30 days)."""
    return compute_score_slopes(_read_latest_weather(spark, data_dir), as_of, days)


@job
def rainy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's spells of consecutive rainy days, which affect outdoor campaigns most."""
    return find_rain_spells(_read_latest_weather(spark, data_dir))


@job
def rescore_what_if(
    spark: SparkSession, data_dir: str, *, rule: ScoreRule = PLATEAU_RULE
) -> DataFrame:
    """Rescore the full history with a different ideal range or penalties and rerank the cities."""
    return rescore_cities(_read_latest_weather(spark, data_dir), rule)
