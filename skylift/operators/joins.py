"""Join helpers for skewed keys and small lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylift.functions import named
from skylift.session import SKEW_JOIN_SETTINGS, apply_default_settings

MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_salt: str | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only when both sides come directly from a shuffle. A lookup that
    was just grouped by the join key would reuse its partitioning, disabling skew handling. Adding
    the key's hash to the join keys forces the shuffle without changing the result.

    AQE also splits exact duplicates across tasks, which a salt derived from row values cannot do.
    ``SKEW_JOIN_SETTINGS`` are applied as session defaults and remain set after the call.

    Rows with a null join key never match. They are spread evenly by the ``null_salt`` column.
    """
    apply_default_settings(df.sparkSession, SKEW_JOIN_SETTINGS)
    lookup_hash = row_hash = f"hash({', '.join(join_keys)})"
    if null_salt:
        has_null_key = " OR ".join(f"{name} IS NULL" for name in join_keys)
        row_hash = f"IF({has_null_key}, hash({null_salt}), {row_hash})"
    hashed_lookup = lookup.select("*", *named(_key_hash=lookup_hash))
    joined = df.select("*", *named(_key_hash=row_hash)).join(
        hashed_lookup, [*join_keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``MAX_BROADCAST_ROWS``.

    Spark has no size estimate for a materialized table and would shuffle the other side first.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
