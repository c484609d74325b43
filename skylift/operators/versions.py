"""Deduplication and upsert helpers. No stored table or feed enforces key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skylift.functions import named
from skylift.operators.joins import join_lookup
from skylift.schemas import CAMPAIGN_DAY_KEY, CITY_DAY_KEY, WEATHER_DAILY


def version_struct(
    columns: Sequence[str], key_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    """Build a SQL struct of the non-key columns that sorts highest for the latest version."""
    remaining_cols = [name for name in columns if name not in (*key_cols, *order_cols)]
    return f"struct({', '.join([*order_cols, *remaining_cols])})"


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values.

    The remaining columns break ties, and nulls sort lowest. Partial aggregation means each input
    task shuffles only one row per key, however many duplicates it reads.
    """
    columns = df.columns
    latest = df.groupBy(*key_cols).agg(
        *named(_latest=f"max({version_struct(columns, key_cols, order_cols)})")
    )
    return latest.selectExpr(
        *(name if name in key_cols else f"_latest.{name}" for name in columns)
    )


def upsert_by_key(
    existing: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``existing``, replacing all rows whose key appears in the batch."""
    batch = batch.selectExpr(*existing.columns)
    return batch.unionByName(
        join_lookup(existing, batch.select(*key_cols), key_cols, "left_anti")
    )


def get_latest_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate stored weather by city and date, keeping the row from the latest run."""
    return keep_latest(
        weather.selectExpr(*WEATHER_DAILY.columns), CITY_DAY_KEY, ["pipeline_run_date"]
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest incoming record per city and date, by run date and then ``record_id``."""
    return keep_latest(records, CITY_DAY_KEY, ["pipeline_run_date", "record_id"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per campaign and date, by ``pulled_at`` and then ``update_id``."""
    return keep_latest(updates, CAMPAIGN_DAY_KEY, ["pulled_at", "update_id"])
