"""Identify languages with bit-sliced Bloom filters, one per language.

All filters use the same hash functions, and each cell holds one bit per language. The bitwise AND
of an n-gram's cells is therefore the mask of all languages that contain it. The predicted language
is the one with the most hits after subtracting the expected false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylift.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids
from skylift.llm.corpus import held_out, read_documents
from skylift.llm.tasks import Batches, aggregate_to_array, annotate
from skylift.llm.texts import (
    LOW_BYTE_MASKS,
    TextBuffer,
    build_byte_classes,
    uint64_windows,
    iter_row_slices,
)
from skylift.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (3, 5)
_CELLS_PER_NGRAM = 8
_MAX_BUFFERED_COUNTS = 4_000_000
_PROBE_MULTIPLIERS = mix64(
    np.arange(1, 4, dtype=np.uint64) * GOLDEN_RATIO_64
) | np.uint64(1)
_LETTERS = build_byte_classes(rb"[a-z\x80-\xFF]")
_LETTERS_ONLY = bytes(byte if _LETTERS[byte] else ord(" ") for byte in range(256))
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte n-grams of space-padded words and per-text offsets for each n-gram order."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    padded = TextBuffer.of(pc.binary_join_element_wise("", lowercased, "", " "))
    windows = uint64_windows(padded.data.translate(_LETTERS_ONLY)).copy()
    is_letter = np.append(
        padded.translated(_LETTERS).view(bool), np.zeros(max(_NGRAM_ORDERS), bool)
    )
    for order in _NGRAM_ORDERS:
        inner_masks = [
            is_letter[shift : shift + len(windows)] for shift in range(1, order - 1)
        ]
        starts = np.flatnonzero(np.logical_and.reduce(inner_masks))
        yield windows[starts] & LOW_BYTE_MASKS[order], np.searchsorted(
            starts, padded.offsets
        )


def _probe_indices(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' cell indices for each hash function. ``n_cells`` must be a power of two."""
    for multiplier in _PROBE_MULTIPLIERS:
        yield (ngrams * multiplier >> 65 - n_cells.bit_length()).view(np.int64)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit ``i % 8`` of ``planes[i // 8]`` is the filter for ``languages[i]``, most frequent first."""

    languages: Sequence[str]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Estimate each filter's false positive rate from its fill ratio."""
        set_bits = np.concatenate(
            [np.bincount(p, minlength=256) @ _BYTE_TO_BITS for p in self.planes]
        )
        fill_ratio = set_bits[: len(self.languages)] / self.planes.shape[1]
        return fill_ratio ** len(_PROBE_MULTIPLIERS)

    def true_hits(self, texts: pa.Array) -> np.ndarray:
        """Estimate n-gram hits per text and language, corrected for false positives."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        totals = np.zeros((len(texts), 1))
        for ngrams, offsets in _extract_ngrams(texts):
            probes, row_starts = (
                list(_probe_indices(ngrams, self.planes.shape[1])),
                offsets_to_segment_ids(offsets) << 8,
            )
            totals[:, 0] += np.diff(offsets)
            for counts, plane in zip(mask_counts, self.planes):
                masks = np.bitwise_and.reduce([plane[indices] for indices in probes])
                counts += np.bincount(row_starts + masks, minlength=len(counts))
        hits = np.hstack(
            [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in mask_counts]
        )
        fp_rates = self.false_positive_rates
        return np.maximum(hits[:, : len(self.languages)] - totals * fp_rates, 0) / (
            1 - fp_rates
        )

    def describe(self, texts: pa.Array) -> tuple[Sequence[str], np.ndarray]:
        """Return each text's predicted language and that language's fraction of all hits."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Round to whole n-grams so that a fractional hit can't break a tie between languages.
        hits = np.rint(self.true_hits(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[hits.argmax(axis=1)]
        scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1)
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter


def _count_ngrams(batches: Batches) -> Batches:
    """Pre-aggregate a task's n-gram counts by language before the shuffle, in a bounded buffer."""
    buffer, n_buffered = defaultdict(list), 0

    def flush_buffer() -> Batches:
        while buffer:
            language, tables = buffer.popitem()
            grouped = pa.concat_tables(tables).group_by("gram", use_threads=False)
            counts = grouped.aggregate([("n", "sum")])
            columns = [
                pa.repeat(language, len(counts)),
                counts["gram"],
                counts["n_sum"],
            ]
            yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams, _ in (
                result
                for rows in iter_row_slices(texts)
                for result in _extract_ngrams(texts[rows])
            ):
                distinct, counts = np.unique(ngrams.view(np.int64), return_counts=True)
                buffer[language].append(pa.table({"gram": distinct, "n": counts}))
                n_buffered += len(distinct)
        if n_buffered > _MAX_BUFFERED_COUNTS:
            yield from flush_buffer()
            n_buffered = 0
    yield from flush_buffer()


def fit_language_filters(
    docs: DataFrame, *, min_rate: float = 2e-6, min_rate_ratio: float = 0.25
) -> LanguageBloomFilters:
    """Fit the Bloom filters on all documents with non-null ``text`` and ``lang``.

    In a large corpus, nearly every n-gram appears in every language, if only in quotations. An
    n-gram is therefore added to a language's filter only if its rate is at least ``min_rate`` and
    at least ``min_rate_ratio`` times its highest rate in any language. Each filter then holds at
    most ``1 / min_rate`` n-grams, which bounds the model size regardless of corpus size.
    """
    partial = docs.select("lang", "text").dropna()
    partial = partial.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = materialize(partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_size = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = by_size.limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    language_index = totals.append_column("bit", pa.array(np.arange(len(totals))))

    rates = counts.join(
        F.broadcast(docs.sparkSession.createDataFrame(language_index)), "lang"
    )
    rates = rates.selectExpr("bit", "gram", "n / total AS rate").filter(
        F.col("rate") >= min_rate
    )
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    members = rates.filter(F.col("rate") >= min_rate_ratio * F.col("highest")).select(
        "bit", "gram"
    )
    max_ngrams = members.groupBy("bit").count().agg(F.max("count")).first()[0] or 0
    n_cells = 1 << max(max_ngrams * _CELLS_PER_NGRAM, 1 << 12).bit_length()

    def insert_ngrams(planes: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            plane, bit = np.divmod(batch["bit"].to_numpy(), 8)
            for indices in _probe_indices(
                batch["gram"].to_numpy().view(np.uint64), n_cells
            ):
                np.bitwise_or.at(planes, (plane, indices), (1 << bit).astype(np.uint8))

    shape = (max(-(-len(totals) // 8), 1), n_cells)
    planes = aggregate_to_array(members, insert_ngrams, shape, np.uint8, np.bitwise_or)
    return LanguageBloomFilters(totals["lang"].to_pylist(), planes)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns for every row.

    Predictions use the full text and no other column. Ties are broken by the most training text,
    then alphabetically. Text that is null or has no letters is labelled ``und`` with score 0, as is
    all text if the model has no languages.
    """
    return annotate(docs, "lang_pred string, score double", filters.describe)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out(folds=4, fold=2)
    )
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
