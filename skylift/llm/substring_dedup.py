"""Exact byte-level substring deduplication: remove passages that occur in an earlier document.

A suffix array of the whole corpus would not fit in one task, so suffixes are partitioned such that
equal windows are co-located. A window's *anchor* is the minimum hash among its substrings of about
half its length (a minimizer), and consecutive windows with the same anchor form a *fragment*.

1. Count anchors across the corpus. An anchor that occurs in only one document can't be part of a
   duplicate, which filters out most text before the next shuffle.
2. Shuffle the remaining fragments into buckets by anchor. In each bucket, interval expansion on the
   Burrows-Wheeler transform finds the groups of equal windows and each group's first document.
3. Send the duplicate masks back to the documents and remove the bytes they cover.

To mitigate skew, fragments with a hot anchor are split into single windows and spread over all
buckets. Hashes are only used for partitioning; every match is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from skylift.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from skylift.llm.burrows_wheeler import find_min_window_owners
from skylift.llm.chunks import (
    CHUNK_BYTES,
    COUNTS_TOPIC,
    MAX_COUNT,
    ChunkedCorpus,
    answers,
    pack_requests,
    pack_count_requests,
    total_counts,
    unpack_messages,
)
from skylift.llm.corpus import DOCUMENTS
from skylift.llm.texts import LOW_BYTE_MASKS, TextBuffer, WordSpans, uint64_windows
from skylift.sources.tables import read_table

_REPEATS_TOPIC = "repeats"
_MASK_DTYPE = np.uint32
_MASK_BITS = 32
_HASH_BATCH_SIZE = 1 << 15
_BWT_BATCH_SYMBOLS = 1 << 16
_MAX_DOC_ID = np.iinfo(np.int64).max
_LABEL_DTYPE = np.dtype([("route", "<u4"), ("windows", "u1"), ("doc_id", "<i8")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class _Fragments:
    """Runs of consecutive windows in a chunk. Equal windows share a route (partition key)."""

    starts: np.ndarray
    windows: np.ndarray
    doc_ids: np.ndarray
    routes: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> _Fragments:
        return _Fragments(*(column[rows] for column in vars(self).values()))


@dataclass(frozen=True)
class _FragmentDeduplicator:
    """Maps duplicate fragments to their first occurrence, so that each is looked up only once."""

    firsts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(
        cls, contents: np.ndarray, window_counts: np.ndarray
    ) -> _FragmentDeduplicator:
        """Build the mapping from fragment contents. Rows must be sorted by document."""
        rows = np.column_stack([contents, window_counts.astype(np.uint8)])
        keys = TextBuffer(
            rows.tobytes(), np.arange(len(rows) + 1) * rows.shape[1]
        ).to_arrow()
        group_ids = keys.dictionary_encode().indices.to_numpy()
        return cls(
            np.flatnonzero(is_run_start(np.maximum.accumulate(group_ids))), group_ids
        )

    def expand(
        self, masks: np.ndarray, window_counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Copy first-occurrence masks to duplicates. Those in later documents get a full mask."""
        full_masks = ((1 << window_counts.astype(np.int64)) - 1).astype(_MASK_DTYPE)
        in_later_doc = doc_ids > doc_ids[self.firsts][self.numbers]
        return np.where(in_later_doc, full_masks, masks[self.numbers])


@dataclass(frozen=True)
class _FragmentRequests:
    """A chunk's deduplicated fragment lookups, and the mapping back to all its candidates."""

    candidates: _Fragments
    copies: _FragmentDeduplicator
    parts: _Fragments
    part_counts: np.ndarray
    part_copies: _FragmentDeduplicator
    order: np.ndarray

    @property
    def asked(self) -> _Fragments:
        return self.parts[self.part_copies.firsts[self.order]]

    def candidate_masks(self, response_masks: np.ndarray) -> np.ndarray:
        """Return a bitmask per candidate, marking its windows that occur in an earlier document."""
        masks = np.empty_like(response_masks)
        masks[self.order] = response_masks
        masks = self.part_copies.expand(masks, self.parts.windows, self.parts.doc_ids)
        masks <<= concat_ranges(0, self.part_counts).astype(_MASK_DTYPE)
        masks = np.bitwise_or.reduceat(masks, lengths_to_offsets(self.part_counts)[:-1])
        return self.copies.expand(
            masks, self.candidates.windows, self.candidates.doc_ids
        )


@dataclass(frozen=True)
class _SubstringDedupSteps:
    """The per-chunk and per-bucket deduplication steps, in execution order."""

    window: int
    crowded: int
    buckets: int

    @property
    def most_windows(self) -> int:
        """The maximum number of consecutive windows that can contain the same anchor."""
        return min(self.window // 2 + 1, _MASK_BITS)

    @property
    def width(self) -> int:
        """The maximum fragment length in bytes."""
        return self.window + self.most_windows - 1

    def count_anchors(self, chunk_id: int, docs: pa.Table, _: None) -> pa.Table:
        fragments = self._fragments(docs, TextBuffer.of(docs["text"]))
        return pack_count_requests(chunk_id, self.buckets, fragments.routes)

    def send_fragments(
        self, chunk_id: int, docs: pa.Table, responses: pa.Table
    ) -> pa.Table:
        texts = TextBuffer.of(docs["text"])
        fragments = self._questions(docs, texts, responses).asked
        metadata = np.rec.fromarrays(
            [fragments.routes, fragments.windows, fragments.doc_ids], _LABEL_DTYPE
        )
        contents = self._bytes(texts, fragments)
        messages = pack_requests(
            _REPEATS_TOPIC, chunk_id, self.buckets, fragments.routes, contents, metadata
        )
        # Use zstd: Spark's default codec only compresses repeats, and short fragments have few.
        return _recode_message_keys(messages, zstandard.ZstdCompressor().compress)

    def find_repeats(self, messages: pa.Table) -> np.ndarray:
        """Return a bitmask per fragment in a bucket, marking windows seen in earlier documents."""
        messages = _recode_message_keys(
            messages, zstandard.ZstdDecompressor().decompress
        )
        metadata = unpack_messages(messages, "values", _LABEL_DTYPE)
        doc_order = np.argsort(metadata["doc_id"])
        contents = unpack_messages(messages, "keys", np.uint8).reshape(-1, self.width)[
            doc_order
        ]
        routes, window_counts, doc_ids = (
            metadata[name][doc_order] for name in _LABEL_DTYPE.names
        )
        deduplicator = _FragmentDeduplicator.of(contents, window_counts)

        route_order = np.argsort(routes[deduplicator.firsts])
        group_offsets = run_offsets(routes[deduplicator.firsts[route_order]])
        masks = np.empty(len(route_order), _MASK_DTYPE)
        bits = 1 << np.arange(self.most_windows)
        for start, end in blocks(group_offsets, _BWT_BATCH_SYMBOLS // (self.width + 1)):
            batch = route_order[group_offsets[start] : group_offsets[end]]
            rows = deduplicator.firsts[batch]
            lengths = window_counts[rows].astype(np.int64) + self.window - 1
            min_doc_ids = find_min_window_owners(
                contents[rows], lengths, doc_ids[rows], self.window
            )
            masks[batch] = (
                min_doc_ids[:, : self.most_windows] < doc_ids[rows, None]
            ) @ bits

        response_masks = np.empty(len(metadata), _MASK_DTYPE)
        response_masks[doc_order] = deduplicator.expand(masks, window_counts, doc_ids)
        return response_masks

    def cut(self, _: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        texts = TextBuffer.of(docs["text"])
        requests = self._questions(docs, texts, responses)
        masks = requests.candidate_masks(
            answers(responses, _REPEATS_TOPIC, _MASK_DTYPE)
        ).astype(np.int64)
        positions = requests.candidates.starts[masks > 0]
        masks = masks[masks > 0]
        # A fragment's windows all overlap, so its first and last duplicates cover those in between.
        starts = positions + np.frexp(masks & -masks)[1] - 1
        ends = positions + np.frexp(masks)[1] - 1 + self.window
        spans, remaining_bytes = _remove_spans(texts, starts, ends)
        columns = [docs["doc_id"], np.diff(texts.offsets), spans, remaining_bytes]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])

    def _anchors(self, data: bytes) -> np.ndarray:
        """Compute the anchor of every window in ``data``."""
        length = self.window - self.most_windows + 1
        block_hashes = (
            uint64_windows(data) & LOW_BYTE_MASKS[min(length, 8)]
        ) * GOLDEN_RATIO_64
        block_hashes ^= block_hashes >> 32
        hashes = block_hashes[: len(data) - length + 1] * GOLDEN_RATIO_64
        for offset in range(8, length, 8):
            hashes += block_hashes[min(offset, length - 8) :][: len(hashes)]
            hashes *= GOLDEN_RATIO_64
        covered = 1
        while covered < self.most_windows:
            step = min(covered, self.most_windows - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _fragments(self, docs: pa.Table, texts: TextBuffer) -> _Fragments:
        """Group the windows within each document into runs that share an anchor."""
        window_ends = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[window_ends] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(texts.data) - self.window + 1, _HASH_BATCH_SIZE):
            batch_anchors = self._anchors(
                texts.data[start : start + _HASH_BATCH_SIZE + self.window - 1]
            )
            batch_is_boundary = is_boundary[start : start + len(batch_anchors)]
            batch_is_boundary |= is_run_start(batch_anchors)
            anchors.append(batch_anchors.compress(batch_is_boundary))

        boundaries = np.flatnonzero(is_boundary)
        first_runs = np.searchsorted(boundaries, texts.offsets[:-1])
        runs_per_text = np.searchsorted(boundaries, window_ends) - first_runs
        runs = concat_ranges(first_runs, runs_per_text)
        doc_ids = np.repeat(
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), runs_per_text
        )
        # In periodic text an anchor recurs before it leaves the window, so its run must be split.
        fragments_per_run = -(
            (boundaries[runs] - boundaries[runs + 1]) // self.most_windows
        )
        runs = np.repeat(runs, fragments_per_run)
        starts = boundaries[runs] + self.most_windows * concat_ranges(
            0, fragments_per_run
        )
        window_counts = np.minimum(boundaries[runs + 1] - starts, self.most_windows)
        routes = mix64(np.concatenate(anchors)[runs])
        return _Fragments(
            starts, window_counts, np.repeat(doc_ids, fragments_per_run), routes
        )

    def _bytes(self, texts: TextBuffer, fragments: _Fragments) -> np.ndarray:
        """Return a zero-padded byte matrix with one row per fragment."""
        padded = np.frombuffer(texts.data + bytes(self.width), np.uint8)
        rows = sliding_window_view(padded, self.width)[fragments.starts]
        length_masks = np.tri(
            self.most_windows + 1, self.width, self.window - 2, np.uint8
        )
        return rows * length_masks.take(fragments.windows, axis=0)

    def _questions(
        self, docs: pa.Table, texts: TextBuffer, responses: pa.Table
    ) -> _FragmentRequests:
        """Build deduplicated requests for fragments whose anchor occurs in another document."""
        fragments = self._fragments(docs, texts)
        _, anchor_ids, local_counts = np.unique(
            fragments.routes, return_inverse=True, return_counts=True
        )
        global_counts = answers(responses, COUNTS_TOPIC, np.uint16)
        is_hot = global_counts >= self.crowded
        is_shared = is_hot | (global_counts > local_counts)
        sample_doc_ids = np.empty(len(local_counts), np.int64)
        sample_doc_ids[anchor_ids] = fragments.doc_ids
        is_shared[anchor_ids[fragments.doc_ids != sample_doc_ids[anchor_ids]]] = True

        candidate_rows = np.flatnonzero(is_shared[anchor_ids])
        candidates = fragments[candidate_rows]
        deduplicator = _FragmentDeduplicator.of(
            self._bytes(texts, candidates), candidates.windows
        )
        should_split = is_hot[anchor_ids[candidate_rows[deduplicator.firsts]]]
        parts, part_counts = self._split(
            texts, candidates[deduplicator.firsts], should_split
        )
        part_deduplicator = _FragmentDeduplicator.of(
            self._bytes(texts, parts), parts.windows
        )
        order = np.argsort(parts.routes[part_deduplicator.firsts], kind="stable")
        return _FragmentRequests(
            candidates, deduplicator, parts, part_counts, part_deduplicator, order
        )

    def _split(
        self, texts: TextBuffer, fragments: _Fragments, should_split: np.ndarray
    ) -> tuple[_Fragments, np.ndarray]:
        """Split the flagged fragments into single windows, each partitioned by its own hash."""
        counts = np.where(should_split, fragments.windows, 1)
        parts = fragments[np.repeat(np.arange(len(counts)), counts)]
        is_split = np.repeat(should_split, counts)
        starts = parts.starts + concat_ranges(0, counts)
        window_spans = WordSpans(
            starts[is_split], starts[is_split] + self.window, np.empty(0, np.int64)
        )
        parts.routes[is_split] = texts.hashes(window_spans)
        window_counts = np.where(is_split, 1, parts.windows)
        return _Fragments(starts, window_counts, parts.doc_ids, parts.routes), counts


def _recode_message_keys(
    messages: pa.Table, recode: Callable[[bytes], bytes]
) -> pa.Table:
    keys = pa.array(map(recode, messages["keys"].to_pylist()), pa.binary())
    return messages.set_column(messages.column_names.index("keys"), "keys", keys)


def _remove_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Merge sorted byte ranges per text; return the merged spans and the remaining bytes."""
    text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
    is_span_start = is_run_start(text_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts, ends, text_ids = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        text_ids[is_span_start],
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    relative_bounds = [bounds - texts.offsets[text_ids] for bounds in (starts, ends)]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining_bytes = np.frombuffer(texts.data, np.uint8)[keep_mask].tobytes()
    remaining_offsets = texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return spans, TextBuffer(remaining_bytes, remaining_offsets).to_arrow().cast(
        pa.binary()
    )


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 50,
    crowded: int = 8192,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross document
    boundaries and are computed on the original input, before any removal. Rows with the same id are
    not deduplicated against each other, and null ids sort last. An anchor that occurs at least
    ``crowded`` times is a hot key and is spread over the buckets; this threshold and
    ``chunk_bytes`` bound task memory and don't affect the result.

    Returns one row per row of ``docs``, with only these columns: ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` (byte offsets, end-exclusive), and the remaining bytes in ``kept``.
    ``kept`` is binary because a span boundary can fall inside a multi-byte character.
    """
    if window < 1 or not 1 < crowded <= MAX_COUNT:
        raise ValueError(
            f"window must be positive, and crowded between 2 and {MAX_COUNT}"
        )
    chunks = ChunkedCorpus.of(docs, chunk_bytes)
    steps = _SubstringDedupSteps(window, crowded, chunks.count)
    counts = chunks.exchange(steps.count_anchors, total_counts)
    repeats = chunks.exchange(steps.send_fragments, steps.find_repeats, counts)
    return chunks.map(steps.cut, _RESULT_SCHEMA, counts.unionByName(repeats))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, DOCUMENTS)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
