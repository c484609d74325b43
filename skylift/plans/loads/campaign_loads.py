"""Load the nightly campaign pulls. Each update is a full snapshot of a day, never a delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.dates import on_dates
from skylift.functions.metrics import change_pct
from skylift.operators.versions import latest_updates
from skylift.registry import job
from skylift.schemas import (
    CAMPAIGN_DAILY,
    CAMPAIGN_DAY_KEY,
    CAMPAIGN_MEASURES,
    CAMPAIGN_UPDATES,
    SOURCE_KEY,
)
from skylift.session import materialize, run_concurrently
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse, collect_distinct_dates


def count_restatements(updates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the new, restated and unchanged campaign days in ``updates`` per brand and channel."""
    stored = campaigns.groupBy(*CAMPAIGN_DAY_KEY).agg(
        *named(
            stored_rows="count(*)",
            **{f"stored_{m}": f"sum({m})" for m in CAMPAIGN_MEASURES},
        )
    )
    is_unchanged = " AND ".join(
        f"{measure} <=> stored_{measure}" for measure in CAMPAIGN_MEASURES
    )
    comparison = (
        latest_updates(updates)
        .join(stored, CAMPAIGN_DAY_KEY, "left")
        .select(
            "*", *named(restated=f"IF(stored_rows IS NULL, NULL, NOT ({is_unchanged}))")
        )
    )

    def delta_expr(measure: str) -> str:
        return f"sum(IF(restated, coalesce({measure}, 0) - coalesce(stored_{measure}, 0), 0))"

    return comparison.groupBy(*SOURCE_KEY).agg(
        *named(
            new_keys="count_if(restated IS NULL)",
            restated_keys="count_if(restated)",
            unchanged_keys="count_if(NOT restated)",
            spend_change=f"CAST({delta_expr('spend')} AS DECIMAL(28, 2))",
            conversions_change=delta_expr("conversions"),
            oldest_restated="min(date) FILTER (WHERE restated)",
        )
    )


def count_duplicates_by_source(campaigns: DataFrame) -> DataFrame:
    """Count exact duplicate rows per brand and channel, with the spend and conversions they add."""
    row_counts = campaigns.groupBy(*CAMPAIGN_DAILY.columns).agg(
        *named(copies="count(*)")
    )
    return row_counts.groupBy(*SOURCE_KEY).agg(
        *named(
            stored_rows="sum(copies)",
            repeated_rows="sum(copies - 1)",
            repeated_spend="CAST(sum((copies - 1) * spend) AS DECIMAL(28, 2))",
            repeated_conversions="sum((copies - 1) * conversions)",
            overstated_pct=change_pct("sum(copies * conversions)", "sum(conversions)"),
        )
    )


@job
def campaign_nightly_merge(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest update per campaign and day into the campaign table; return the table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table, batch = run_concurrently(
        spark,
        lambda: warehouse.adopt(data_dir, CAMPAIGN_DAILY),
        lambda: materialize(
            latest_updates(read_table(spark, data_dir, CAMPAIGN_UPDATES))
        ),
    )
    table.merge(batch, CAMPAIGN_DAY_KEY)
    return table.read()


@job
def campaign_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how much a campaign merge would change previously reported metrics."""
    updates = read_table(spark, data_dir, CAMPAIGN_UPDATES)
    campaigns = read_table(spark, data_dir, CAMPAIGN_DAILY).filter(
        on_dates(collect_distinct_dates(updates))
    )
    return count_restatements(updates, campaigns)


@job
def campaign_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows inflate each channel's dashboard metrics."""
    return count_duplicates_by_source(read_table(spark, data_dir, CAMPAIGN_DAILY))
