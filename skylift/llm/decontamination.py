"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and runs of
ASCII punctuation, control characters or whitespace between words collapse to a single space. One
automaton indexes all items, so each document is scanned once regardless of the number of items.

An item's sliding windows overlap, so indexing them all would store every word thirteen times.
Instead, items are split into half-window anchors such that every window contains a complete anchor.
When an anchor matches, the few windows containing it are checked for an exact match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.llm.corpus import read_benchmark, read_documents
from skylift.llm.tasks import annotate, temp_column_name
from skylift.llm.texts import ALPHANUMERIC, TextBuffer, to_code_point_positions
from skylift.session import materialize

_NORMALISATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_HIT, _HIT_RUN = b"x", re.compile(rb"x+")
_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_MATCH_FIELDS = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"

BenchmarkItem = tuple[str | None, str]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _normalise_words(words: Sequence[bytes]) -> str:
    """Join words, one character per byte, padding with spaces so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


@dataclass(frozen=True)
class _Anchor:
    """A pattern of ``length`` words. ``places`` lists occurrences as (item ID, item words, end)."""

    length: int
    window: int
    places: list[tuple[str | None, list[bytes], int]] = field(default_factory=list)

    @cached_property
    def windows(self) -> dict[tuple[int, int], dict[bytes, set[str | None]]]:
        """Map each enclosing window to its item IDs, grouped by (anchor end, width) in words.

        The index is built lazily on the first match. Each match then costs only a few lookups, even
        if the anchor is a common phrase shared by thousands of items.
        """
        index = defaultdict(lambda: defaultdict(set))
        for item_id, words, end in self.places:
            width = min(self.window, len(words))
            for start in range(
                max(end - width, 0), min(end - self.length, len(words) - width) + 1
            ):
                index[end - start, width][b" ".join(words[start : start + width])].add(
                    item_id
                )
        return index


@dataclass(frozen=True)
class BenchmarkMatcher:
    """Matches benchmark windows. The automaton is built per task, as it's far larger than ``items``."""

    items: Sequence[BenchmarkItem]
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Build the automaton over all anchors. An item that fits in one window is its own anchor."""
        automaton = ahocorasick.Automaton()
        half_window = (self.window + 1) // 2
        for item_id, text in self.items:
            words = _words(text.encode())
            length = half_window if len(words) > self.window else max(len(words), 1)
            for end in range(length, len(words) + 1, self.window - half_window + 1):
                pattern = _normalise_words(words[end - length : end])
                if pattern not in automaton:
                    automaton.add_word(pattern, _Anchor(length, self.window))
                automaton.get(pattern).places.append((item_id, words, end))
        automaton.make_automaton()
        return automaton

    def scan(
        self, text: bytes
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Return a text's word count, matched item IDs, and maximal spans of matched words."""
        words = _words(text)
        normalised = _normalise_words(words)
        matches = {}
        hit_mask = bytearray(len(words))
        cursor = 1
        end_word = 0
        for last_char, anchor in (
            self.automaton.iter(normalised) if self.automaton else ()
        ):
            end_word += normalised.count(" ", cursor, last_char + 1)
            cursor = last_char + 1
            for (anchor_end, width), ids_by_ngram in anchor.windows.items():
                start = end_word - anchor_end
                if (
                    start >= 0
                    and (ngram := b" ".join(words[start : start + width]))
                    in ids_by_ngram
                ):
                    matches[anchor_end, anchor.length, ngram] = ids_by_ngram[ngram]
                    hit_mask[start : start + width] = _HIT * width
        runs = [run.span() for run in _HIT_RUN.finditer(hit_mask)]
        return (
            len(words),
            sorted(set().union(*matches.values()) - {None}),
            _add_original_offsets(text, runs),
        )

    def describe(self, texts: pa.Array) -> Iterator[tuple]:
        """Run ``scan`` on a batch of texts and return the results as columns."""
        return zip(*map(self.scan, texts.cast(pa.large_binary()).to_pylist()))


def _add_original_offsets(
    text: bytes, runs: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Append to each word span its start and end code point offsets in the original text."""
    if not runs:
        return []
    words = TextBuffer(text, np.array([0, len(text)])).words(ALPHANUMERIC)
    byte_spans = np.array(
        [(words.starts[start], words.ends[end - 1]) for start, end in runs]
    )
    return [
        (*run, *span)
        for run, span in zip(runs, to_code_point_positions(text, byte_spans).tolist())
    ]


def _build_matchers(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, automaton_bytes: int
) -> Iterator[BenchmarkMatcher]:
    """Shard the benchmark by hash to target ``automaton_bytes``, and yield one matcher per shard."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_columns)).alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = n_bytes // automaton_bytes + 1
    for shard in range(n_shards):
        rows = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).collect()
        yield BenchmarkMatcher([tuple(row) for row in rows], window)


def _merge_hits(hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    """Merge in hits from other shards by text digest, combining adjacent or overlapping spans."""
    by_digest = extra_hits.groupBy("digest").agg(
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        F.flatten(F.collect_set("spans")).alias("spans"),
    )
    extra_col = temp_column_name()
    by_digest = by_digest.select(F.struct("*").alias(extra_col))
    joined = hits.join(by_digest, F.md5("text") == F.col(extra_col)["digest"], "left")
    spans = f"""aggregate(
        array_sort(concat(spans, coalesce({extra_col}.spans, array()))),
        CAST(array() AS {_SPANS_TYPE}),
        (done, next) -> IF(
            try_element_at(done, -1).end_word >= next.first_word,
            array_append(slice(done, 1, size(done) - 1), named_struct(
                'first_word', element_at(done, -1).first_word,
                'end_word', greatest(element_at(done, -1).end_word, next.end_word),
                'start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, next.end))),
            array_append(done, next)))"""
    item_ids = (
        f"array_sort(array_union(item_ids, coalesce({extra_col}.item_ids, array())))"
    )
    return joined.withColumns(
        {"spans": F.expr(spans), "item_ids": F.expr(item_ids)}
    ).drop(extra_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = 6 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text_columns``, such as a question and its answer. A
    text shorter than ``window`` words is a single window, and a text with no words has none. Items
    with a null ID still match but are omitted from ``item_ids``. A benchmark larger than
    ``automaton_bytes`` is matched in several passes with the same result. Each task needs about
    sixty times ``automaton_bytes`` of memory.

    All rows are preserved and these columns are added or overwritten: ``n_words``, ``item_ids``
    (sorted strings), ``spans`` (maximal runs of matched words, with end-exclusive code point
    offsets into the original text), ``n_hit``, and ``contaminated`` (true if at least
    ``min_hit_percent`` of the words match). Null or empty text has no words and is not contaminated.
    """
    if window < 1 or automaton_bytes < 1:
        raise ValueError("window and automaton_bytes must be positive")
    matchers = _build_matchers(benchmark, text_columns, window, automaton_bytes)
    hits = annotate(docs, _MATCH_FIELDS, next(matchers).describe)
    passes = (
        annotate(docs.select("text"), _MATCH_FIELDS, matcher.describe)
        for matcher in matchers
    )
    hit_exprs = "md5(text) AS digest", "item_ids", "spans"
    extra_hits = [
        materialize(df.filter("size(spans) > 0").selectExpr(*hit_exprs))
        for df in passes
    ]
    if extra_hits:
        hits = _merge_hits(hits, reduce(DataFrame.union, extra_hits))
    n_hit = (
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    with_counts = hits.withColumn("n_hit", F.expr(n_hit))
    return with_counts.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    hits = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return hits.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
