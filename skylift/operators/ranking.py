"""Rank scores across cities and across the days within each city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skylift.functions import named
from skylift.operators.joins import join_lookup

# Number of best days, and of worst days, to select per city.
EXTREME_DAYS = 3


def with_score_rank(
    df: DataFrame, score_col: str, rank_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher score. Ties share a rank.

    ``rank()`` would sort all cities in one task. A score from 0 to 10 with two decimals has at most
    1,001 distinct values, so the window runs over per-score counts and the ranks are joined back.
    """
    key_cols = [*partition_cols, score_col]
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    score_counts = df.groupBy(*key_cols).agg(*named(ties="count(*)"))
    rank_expr = (
        f"sum(ties) OVER ({partition_clause} ORDER BY {score_col} DESC) - ties + 1"
    )
    return join_lookup(
        df, score_counts.select(*key_cols, *named(**{rank_col: rank_expr})), key_cols
    )


def with_day_ranks(daily_scores: DataFrame) -> DataFrame:
    """Add ``rank_best`` and its reverse, ``rank_worst``. On ties, the earlier date ranks better.

    ``daily_scores`` has one row per city and date, so the date range bounds each window partition.
    """
    city_window = "PARTITION BY city ORDER BY weather_marketing_score DESC, date"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return daily_scores.select(
        "*",
        *named(
            rank_best=f"bigint(row_number() OVER ({city_window}))",
            rank_worst=f"count(*) OVER ({city_window} {unbounded_frame}) + 1 - row_number() OVER ({city_window})",
        ),
    )
