"""Six-week highs and the cost focus signal, comparing the latest week with the previous five."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylift.defaults import LAST_STORED_DAY
from skylift.functions import named
from skylift.functions.numeric import safe_divide
from skylift.functions.sql import evaluate_once
from skylift.operators.channels import BASELINE_WEEKS, select_top_channel, weekly_totals
from skylift.registry import job
from skylift.schemas import CAMPAIGN_DAILY, SOURCE_KEY
from skylift.sources.tables import read_table

HIGH_LOOKBACK_WEEKS = 6

# Mean costs and their deviations are treated as equal if they match to this many decimal places.
_RELIABLE_DECIMAL_PLACES = 12


def _collect_recent_weeks(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Return one row per channel active in the latest week, with that week's metrics.

    ``earlier`` holds up to five prior weeks, and ``costed`` is the subset with a non-null cost.
    Costs are compared by cross-multiplication to avoid rounding errors.
    """
    week_struct = f"struct(weeks_ago, spend, conversions, {safe_divide('spend', 'conversions')} AS cost)"
    return (
        weekly_totals(campaigns, as_of, HIGH_LOOKBACK_WEEKS)
        .groupBy(*SOURCE_KEY)
        .agg(*named(weeks=f"sort_array(collect_list({week_struct}))"))
        .select(
            *SOURCE_KEY,
            *named(
                latest="weeks[0]", earlier=f"slice(weeks, 2, {HIGH_LOOKBACK_WEEKS})"
            ),
        )
        .select(*SOURCE_KEY, "latest.*", "earlier")
        .filter("weeks_ago = 0")
        .select(
            "*",
            *named(
                costed="filter(earlier, w -> w.cost IS NOT NULL)",
                is_dearest="forall(costed, w -> w.spend * conversions <= spend * w.conversions)",
            ),
        )
    )


def flag_recent_highs(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Flag whether the latest week is a six-week high per channel and metric, including ties."""
    unpivot_expr = """stack(2,
        'conversions', double(conversions),
        CAST(array_compact(earlier.conversions) AS array<double>),
        coalesce(array_max(earlier.conversions) <= conversions, true),
        'cost_per_conversion', cost, costed.cost, is_dearest
    ) AS (metric, current_value, compared, is_high)"""
    return (
        _collect_recent_weeks(campaigns, as_of)
        .selectExpr(*SOURCE_KEY, unpivot_expr)
        .filter("current_value IS NOT NULL")
        .select(
            *SOURCE_KEY,
            "metric",
            "current_value",
            *named(weeks_compared="size(compared)", earlier_high="array_max(compared)"),
            "is_high",
        )
    )


def select_cost_focus(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Select each brand's paid channel whose cost per conversion deviates most from baseline."""
    baseline_costs = f"filter(costed, w -> w.weeks_ago <= {BASELINE_WEEKS}).cost"
    candidates = (
        _collect_recent_weeks(campaigns, as_of)
        .select("*", *named(costs=evaluate_once(baseline_costs)))
        .select(
            *SOURCE_KEY,
            *named(
                cost_per_conversion="cost",
                baseline=safe_divide(
                    "aggregate(costs, 0D, (total, one) -> total + one)", "size(costs)"
                ),
                deviation=safe_divide("cost - baseline", "baseline"),
                is_six_week_high="is_dearest",
            ),
        )
        # Credits can offset other weeks' costs, leaving only floating-point error as the baseline.
        .filter(
            f"deviation IS NOT NULL AND round(baseline, {_RELIABLE_DECIMAL_PLACES}) <> 0"
        )
    )
    return select_top_channel(
        candidates, f"-round(abs(deviation), {_RELIABLE_DECIMAL_PLACES})"
    )


@job
def six_week_high(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Report whether each channel's conversions and cost per conversion are at six-week highs."""
    return flag_recent_highs(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)


@job
def cost_focus_signal(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Select each brand's channel with the largest deviation in cost per conversion this week."""
    return select_cost_focus(read_table(spark, data_dir, CAMPAIGN_DAILY), as_of)
