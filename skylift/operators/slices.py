"""Ordered window operations for groups that are too large for one task.

A window partitioned by city or source sends all rows of a hot key to one task. These helpers
range-partition rows into evenly sized slices instead, regardless of key boundaries. Windows run
within each slice, and only a few summary rows per slice are exchanged. There is one slice per
shuffle partition, so the summary is small enough to process in one task and to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylift.functions import named
from skylift.session import materialize

_SAMPLES_PER_SLICE = 40


def range_partition_into_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``slice`` and an ``ordinal`` that follows ``order_cols`` and is consecutive per slice.

    The input partition ID breaks ties, so a large group of equal rows can span several slices.
    Boundaries are sampled, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .sortWithinPartitions(*order_cols)
        .drop("_origin")
        .select(
            "*",
            *named(
                slice="spark_partition_id()", ordinal="monotonically_increasing_id()"
            ),
        )
    )


def with_slice(
    df: DataFrame, order_cols: Sequence[str], slices: int, tail_size: int = 1
) -> DataFrame:
    """Add ``slice`` and an ``ordinal`` sort key based on ``order_cols``, without shuffling rows.

    Boundaries are sampled once and embedded as a literal, in which each row finds its slice by
    binary search. The input file block breaks ties, so a large group of equal rows can span several
    slices and every scan of the table assigns the same slices. ``near_end`` is false when the
    sample proves that a row isn't among the last ``tail_size`` rows of its slice.
    """
    tiebreaker = "hash(input_file_name(), input_file_block_start()) AS origin"
    keyed = df.select(
        "*", *named(ordinal=f"struct({', '.join(order_cols)}, {tiebreaker})")
    )
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE * slices / max(df.count(), 1))
    sample = keyed.sample(sample_fraction, seed=0).agg(
        *named(drawn="sort_array(collect_list(ordinal))")
    )
    boundary_indices = (
        f"transform(sequence(1L, {slices}), n -> int(n * size(drawn) div {slices}))"
    )
    tail_start_expr = (
        f"IF(get(drawn, at - 1) <=> get(drawn, at), NULL, get(drawn, at - {tail_size}))"
    )
    json_exprs = (
        f"to_json(transform({boundary_indices}, at -> {expr}))"
        for expr in ("get(drawn, at)", tail_start_expr)
    )
    array_type = sample.schema["drawn"].dataType
    boundaries, tail_starts = (
        F.from_json(F.lit(json_str), array_type)
        for json_str in sample.selectExpr(*json_exprs).first()
    )

    def advance_search(index: Column, step: Column) -> Column:
        reaches_boundary = F.get(boundaries, index + step - 1) <= F.col("ordinal")
        return F.when(reaches_boundary, index + step).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(slices.bit_length()))])
    # Wrap in explode() so that predicate pushdown doesn't repeat the search in downstream filters.
    sliced = keyed.withColumn(
        "slice", F.explode(F.array(F.aggregate(steps, F.lit(0), advance_search)))
    )
    near_end = F.coalesce(
        F.col("ordinal") >= F.get(tail_starts, F.col("slice")), F.lit(True)
    )
    return sliced.withColumn("near_end", near_end)


def with_lookback_rows(
    sliced: DataFrame, num_rows: int, among: str = "true"
) -> DataFrame:
    """Copy the preceding ``num_rows`` rows into each slice, flagged with ``is_lead_in``.

    Callers should evaluate a window frame of at most that many preceding rows, then drop the
    flagged rows. The optional ``among`` predicate narrows the search for each slice's last rows.
    """
    reverse_row_number = "row_number() OVER (PARTITION BY slice ORDER BY ordinal DESC)"
    target_slices = (
        f"collect_set(slice) OVER (ORDER BY ordinal DESC ROWS {num_rows} PRECEDING)"
    )
    lookback_rows = (
        sliced.filter(among)
        .select("*", *named(_from_end=reverse_row_number))
        .filter(f"_from_end <= {num_rows}")
        .select("*", *named(_readers=f"array_remove({target_slices}, slice)"))
        .withColumn("slice", F.explode("_readers"))
        .selectExpr(*sliced.columns, "true AS is_lead_in")
    )
    return sliced.selectExpr("*", "false AS is_lead_in").unionByName(lookback_rows)


def with_next_marked_row(
    sliced: DataFrame, key_cols: Sequence[str], is_mark: str, value: str
) -> DataFrame:
    """Add ``next_mark``: ``ordinal`` and ``value`` of the key's current or next marked row."""
    keys_sql = ", ".join(key_cols)
    mark_expr = f"IF({is_mark}, struct(ordinal, {value} AS value), NULL)"
    first_marks = sliced.groupBy("slice").agg(
        *named(
            first=f"min(IF({is_mark}, struct({mark_expr} AS mark, struct({keys_sql}) AS key), NULL))"
        )
    )
    later_slices_window = (
        "ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    following_marks = first_marks.select(
        "slice", *named(_beyond=f"min(first) OVER ({later_slices_window})")
    )
    later_rows_window = (
        f"PARTITION BY slice, {keys_sql} ORDER BY ordinal DESC ROWS UNBOUNDED PRECEDING"
    )
    later_slice_mark = f"IF(_beyond.key = struct({keys_sql}), _beyond.mark, NULL)"
    return sliced.join(F.broadcast(following_marks), "slice").select(
        *sliced.columns,
        *named(
            next_mark=f"coalesce(min({mark_expr}) OVER ({later_rows_window}), {later_slice_mark})"
        ),
    )


def with_global_position(sliced: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based row index across all slices."""
    slice_stats = sliced.groupBy("slice").agg(
        *named(size="count(*)", first="min(ordinal)")
    )
    offsets = slice_stats.select(
        "slice", *named(_shift="sum(size) OVER (ORDER BY slice) - size - first")
    )
    return sliced.join(F.broadcast(offsets), "slice").select(
        *sliced.columns, *named(position="ordinal + _shift")
    )
