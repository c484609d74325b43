"""Pack documents into fixed-capacity training sequences, splitting only those that don't fit.

Best-fit decreasing bin packing is planned on the length histogram, whose size depends on the
capacity and not on the corpus. The plan is a list of slot runs, and each chunk is joined to its
slot by its rank among the chunks of the same length.
"""

from __future__ import annotations

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylift.llm.arrays import lengths_to_offsets, concat_ranges
from skylift.llm.corpus import read_documents
from skylift.llm.tasks import Batches, use_small_batches
from skylift.llm.texts import TextBuffer, iter_row_slices
from skylift.llm.tokens import TOKEN_ID_DTYPE, Encoder
from skylift.operators.joins import broadcast_if_small
from skylift.session import materialize

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRun(NamedTuple):
    """Slots for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int = MAX_SEQUENCE_LENGTH
) -> list[SlotRun]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` chunks of each length.

    Consecutive sequences with the same layout are filled in one step, so the cost depends only on
    the number of distinct lengths.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    runs, num_sequences = [], 0
    open_groups: list[tuple[int, int, int]] = []
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_chunks:
            best_fit = bisect.bisect_left(open_groups, (length,))
            if best_fit < len(open_groups):
                free_space, first_seq, group_size = open_groups.pop(best_fit)
            else:
                free_space, first_seq = capacity, num_sequences
                group_size = -(-(num_chunks - rank) // (capacity // length))
                num_sequences += group_size
            per_seq = free_space // length
            num_placed = min(num_chunks - rank, group_size * per_seq)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + num_placed,
                    first_seq,
                    capacity - free_space,
                    per_seq,
                )
            )
            rank += num_placed
            num_full, remainder = divmod(num_placed, per_seq)
            num_used = num_full + bool(remainder)
            for space_left, start, end in (
                (free_space - per_seq * length, 0, num_full),
                (free_space - remainder * length, num_full, num_used),
                (free_space, num_used, group_size),
            ):
                if space_left and end > start:
                    bisect.insort(
                        open_groups, (space_left, first_seq + start, end - start)
                    )
    return runs


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    The first chunk holds the remainder, and all later ones are full. Returns only ``doc_id``,
    ``piece`` (0-based chunk index), ``start`` (token offset), ``length``, ``ids`` (little-endian
    32-bit integers) and ``ids_crc32``. A null or empty text yields the single token ``eos_id``.
    Every row is treated as a document, even if its id is null or duplicated.
    """

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = [encoder.encode(text) for text in texts.to_pylist()]
        doc_lengths = np.array([len(ids) + 1 for ids in encoded])
        ids = np.insert(np.concatenate(encoded), np.cumsum(doc_lengths - 1), eos_id)
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        token_buffer = TextBuffer(
            ids.tobytes(), lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": token_buffer.to_arrow().cast(pa.binary()),
            }
        )

    def tokenize_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_row_slices(batch["text"]):
                yield tokenize_batch(batch["doc_id"][rows], batch["text"][rows])

    use_small_batches(docs.sparkSession)
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _with_rank_in_length(chunks: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each chunk length, salting to avoid skew on common lengths."""
    num_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), num_salts)
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    salt_offsets = counts.select(
        "length", "salt", (running_total - F.col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    numbered = salted.withColumn("number", F.row_number().over(salt_window))
    return numbered.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.expr("earlier + number - 1")
    )


def assign_slots(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``, leaving no gaps.

    Drop ``ids`` beforehand if only the layout is needed, to avoid shuffling the tokens.
    """
    chunks = materialize(chunks)
    runs = plan_slots(dict(chunks.groupBy("length").count().collect()), capacity)
    columns = np.array(runs, np.int64).reshape(-1, len(SlotRun._fields)).T
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(columns), names=SlotRun._fields)
    )
    assigned = _with_rank_in_length(chunks).join(
        broadcast_if_small(plan, len(runs)),
        F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        *chunks.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def packing_layout(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed sequences."""
    chunks = tokenize_and_split(
        read_documents(spark, data_dir), Encoder.from_file(tokenizer)
    )
    return assign_slots(chunks.drop("ids"))
