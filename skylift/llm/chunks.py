"""Batched corpus-wide lookups that shuffle only a few bytes per request.

Shuffling one row per shingle would cost many times the size of the text. Instead, documents are
hash-partitioned into chunks of bounded size. Each chunk deduplicates its requests, packs them into
arrays and routes them to buckets by hash. A bucket responds to each message in request order, so
responses need no keys. Even a hot key is requested only once per chunk.

Chunk assignment depends only on row contents, so task retries are deterministic. Within a query,
Spark reuses one shuffle of the text for all passes over the chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylift.llm.arrays import lengths_to_offsets, run_offsets
from skylift.llm.texts import TextBuffer

CHUNK_BYTES = 8 << 20
MAX_COUNT = np.iinfo(np.uint16).max
COUNTS_TOPIC = "counts"

_MESSAGE_SCHEMA = (
    "target int, sender int, topic string, items int, keys binary, values binary"
)
_ROW_BYTES = 100
_MIN_CHUNK_BYTES = 1 << 20
_MAX_CHUNKS_PER_TASK = 32
_TASKS_PER_CORE = 6

ChunkFunction = Callable[[int, pa.Table, pa.Table | None], pa.Table]


@dataclass(frozen=True)
class ChunkedCorpus:
    """Documents hash-partitioned into ``count`` chunks, with the same number of buckets.

    Each of the ``tasks`` processes its chunks or buckets one at a time.
    """

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> ChunkedCorpus:
        """Measure the corpus and split it into chunks of about ``chunk_bytes``, or one per core."""
        texts = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        count = max(
            total_bytes // chunk_bytes + 1, min(total_bytes // _MIN_CHUNK_BYTES, cores)
        )
        chunk = F.pmod(F.xxhash64("doc_id", "text"), count).cast("int")
        tasks = min(
            count, max(count // _MAX_CHUNKS_PER_TASK + 1, _TASKS_PER_CORE * cores)
        )
        return cls(
            texts.withColumn("target", chunk).repartitionById(tasks, "target"),
            count,
            tasks,
        )

    def map(
        self, func: ChunkFunction, schema: str, messages: DataFrame | None = None
    ) -> DataFrame:
        """Call ``func`` with each chunk's id, its documents sorted by id, and its messages."""

        def apply_with_messages(
            key: tuple, docs: pa.Table, letters: pa.Table
        ) -> pa.Table:
            sorted_docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            return func(key[0].as_py(), sorted_docs, letters)

        def apply_without_messages(key: tuple, docs: pa.Table) -> pa.Table:
            return apply_with_messages(key, docs, None)

        chunks = self.rows.groupBy("target")
        if messages is None:
            return chunks.applyInArrow(apply_without_messages, schema)
        grouped_messages = messages.repartitionById(self.tasks, "target").groupBy(
            "target"
        )
        return chunks.cogroup(grouped_messages).applyInArrow(
            apply_with_messages, schema
        )

    def exchange(
        self,
        build_requests: ChunkFunction,
        handle_requests: Callable[[pa.Table], np.ndarray],
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle each chunk's requests to their buckets and return the responses.

        ``handle_requests`` must return one value per request.
        """

        def build_responses(letters: pa.Table) -> pa.Table:
            offsets = lengths_to_offsets(letters["items"].to_numpy())
            return pa.table(
                {
                    "target": letters["sender"],
                    "sender": letters["target"],
                    "topic": letters["topic"],
                    "items": letters["items"],
                    "keys": pa.nulls(len(letters), pa.binary()),
                    "values": _packed(handle_requests(letters), offsets),
                }
            )

        requests = self.map(build_requests, _MESSAGE_SCHEMA, messages).repartitionById(
            self.tasks, "target"
        )
        return requests.groupBy("target").applyInArrow(build_responses, _MESSAGE_SCHEMA)


def _packed(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        TextBuffer(rows.tobytes(), offsets * rows[:1].nbytes)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack_messages(
    letters: pa.Table, column: str, dtype: np.dtype | type
) -> np.ndarray:
    """Deserialize the ``keys`` or ``values`` of all messages into one flat array."""
    return np.frombuffer(TextBuffer.of(letters[column]).data, dtype)


def pack_requests(
    topic: str,
    sender: int,
    buckets: int,
    hashes: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    """Pack requests into one message per bucket. They must be sorted by their 64-bit ``hashes``."""
    targets = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    offsets = run_offsets(targets)
    return pa.table(
        {
            "target": targets[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "topic": pa.repeat(topic, len(offsets) - 1),
            "items": np.diff(offsets).astype(np.int32),
            "keys": _packed(keys, offsets),
            "values": _packed(values, offsets),
        }
    )


def answers(messages: pa.Table, topic: str, dtype: type) -> np.ndarray:
    """Return a chunk's responses for one topic, in request order."""
    return unpack_messages(
        messages.filter(pc.equal(messages["topic"], topic)).sort_by("sender"),
        "values",
        dtype,
    )


def pack_count_requests(sender: int, buckets: int, hashes: np.ndarray) -> pa.Table:
    """Pack a chunk's local hash counts into requests for each distinct hash's global count.

    Hashes are identified only by their bucket and low 32 bits, so collisions occasionally inflate a
    count. Counts saturate at ``MAX_COUNT``. Every chunk receives the same count for a given hash,
    and a count of 1 guarantees that the hash is unique.
    """
    distinct, counts = np.unique(hashes, return_counts=True)
    capped = np.minimum(counts, MAX_COUNT).astype(np.uint16)
    return pack_requests(
        COUNTS_TOPIC, sender, buckets, distinct, distinct.astype(np.uint32), capped
    )


def total_counts(letters: pa.Table) -> np.ndarray:
    """Return the global count for each of a bucket's requests from ``pack_count_requests``."""
    key_ids, _ = pd.factorize(unpack_messages(letters, "keys", np.uint32))
    totals = np.bincount(key_ids, unpack_messages(letters, "values", np.uint16))
    return np.minimum(totals, MAX_COUNT).astype(np.uint16)[key_ids]
