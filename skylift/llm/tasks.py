"""Helpers for running NumPy code in Spark tasks, either per text or as a global aggregation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skylift.llm.texts import TextBuffer, iter_row_slices
from skylift.session import apply_default_settings

Batches = Iterator[pa.RecordBatch]

_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}
_BLOCK_CELLS = 2048
_BLOCK_SCHEMA = "block long, cells binary"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Batches are held off-heap in both the JVM and Python, and the operators slice them anyway.
    """
    apply_default_settings(spark, _SMALL_BATCH_CONFIG)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame, fields_ddl: str, annotate_fn: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns defined by ``fields_ddl``, replacing existing columns with the same names.

    ``annotate_fn`` receives a slice of the texts, with nulls as empty strings, and returns one
    sequence per field. Only the text column is sent to Python, and there is no shuffle.
    """
    use_small_batches(docs.sparkSession)
    schema = StructType.fromDDL(fields_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts):
                columns = zip(
                    annotate_fn(texts[row_slice].fill_null("")),
                    arrow_fields,
                    strict=True,
                )
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on an output field.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    annotated = docs.withColumn(temp_col, annotate_udf(F.col("text").cast("string")))
    return annotated.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def iter_text_slices(batches: Batches) -> Iterator[pa.Array]:
    """Yield a partition's ``text`` column in bounded-size slices, with nulls as empty strings."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            yield batch["text"][row_slice].fill_null("")


def aggregate_to_array(
    df: DataFrame,
    update_fn: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    combine_fn: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate all rows into a single fixed-shape array.

    Each task calls ``update_fn`` to accumulate its rows into a zero-initialised array. The partial
    arrays are shuffled in small blocks and merged on the executors, so the driver collects exactly
    one copy regardless of the number of tasks.
    """
    use_small_batches(df.sparkSession)
    size = int(np.prod(shape))

    def create_accumulator() -> np.ndarray:
        return np.zeros((-(-size // _BLOCK_CELLS), _BLOCK_CELLS), dtype)

    def encode_nonzero_blocks(acc: np.ndarray) -> pa.RecordBatch:
        block_ids = np.flatnonzero(acc.any(axis=1))
        cells = pa.array(
            [acc[block_id].tobytes() for block_id in block_ids], pa.binary()
        )
        return pa.record_batch({"block": block_ids, "cells": cells})

    def merge_blocks(batches: Batches) -> np.ndarray:
        acc = create_accumulator()
        for batch in batches:
            blocks = np.frombuffer(TextBuffer.of(batch["cells"]).data, dtype).reshape(
                -1, _BLOCK_CELLS
            )
            for block_id, block in zip(batch["block"].to_numpy(), blocks):
                combine_fn(acc[block_id], block, out=acc[block_id])
        return acc

    def aggregate_partition(batches: Batches) -> Batches:
        acc = create_accumulator()
        update_fn(acc.ravel()[:size].reshape(shape), batches)
        yield encode_nonzero_blocks(acc)

    def merge_partition(batches: Batches) -> Batches:
        yield encode_nonzero_blocks(merge_blocks(batches))

    partials = df.mapInArrow(aggregate_partition, _BLOCK_SCHEMA)
    merged = partials.repartition("block").mapInArrow(merge_partition, _BLOCK_SCHEMA)
    return merge_blocks(merged.toArrow().to_batches()).ravel()[:size].reshape(shape)
