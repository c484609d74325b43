"""Word shingle sets and prefix filtering for set similarity joins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skylift.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from skylift.llm.chunks import COUNTS_TOPIC, answers, pack_count_requests
from skylift.llm.texts import NON_SPACE, TextBuffer, iter_row_slices

PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, matches int, unique int, prefix array<long>"
)

MAX_PREFIX_MATCHES = 16
# Approximate per-shingle cost of verifying a pair, relative to comparing one prefix shingle.
_VERIFY_COST = 4
# Assumed fraction of candidates that remain after each additional required match.
_CANDIDATE_SURVIVAL_RATE = 0.5


def _build_slice_shingle_sets(
    values: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(values).ascii_lower()
    words = texts.words(NON_SPACE)
    # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
    padded = np.insert(texts.hashes(words), np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts
            )
        ]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    hashes, sizes = zip(
        *(
            _build_slice_shingle_sets(texts[rows], width)
            for rows in iter_row_slices(texts)
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def choose_required_matches(frequencies: np.ndarray, base_length: int) -> int:
    """Choose how many prefix shingles a candidate must share with a document.

    ``frequencies`` holds the document's shingle frequencies, rarest first, which bound its number
    of candidates. Each additional match adds a prefix shingle to compare for every candidate, but
    leaves fewer to verify, unless the shingle is so common that any candidate may contain it.
    Returns the match count that minimises the estimated comparison and verification cost.
    """
    matches = np.arange(
        1, min(MAX_PREFIX_MATCHES, len(frequencies) - base_length + 1) + 1
    )
    prefix_lengths = base_length + matches - 1
    prefix_hits = np.cumsum(frequencies[: prefix_lengths[-1]].astype(np.int64) - 1)[
        prefix_lengths - 1
    ]
    pairs_to_verify = np.minimum(
        prefix_hits[0],
        prefix_hits / matches * _CANDIDATE_SURVIVAL_RATE ** (matches - 1),
    )
    costs = prefix_hits[0] * prefix_lengths + pairs_to_verify * _VERIFY_COST * len(
        frequencies
    )
    return int(matches[np.argmin(costs)])


@dataclass(frozen=True)
class PrefixSteps:
    """The two passes over the chunks: count the shingles, then choose the prefixes."""

    width: int
    percent: int
    buckets: int

    def count_shingles(self, chunk_id: int, docs: pa.Table, _: None) -> pa.Table:
        return pack_count_requests(
            chunk_id, self.buckets, build_shingle_sets(docs["text"], self.width)[0]
        )

    def profile(self, _: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each document's shingle set size, digest and prefix of rarest shingles.

        The ``unique`` shingles sort first but can never match, so ``prefix`` omits them. The prefix
        is empty if they alone rule out similarity to any other document.
        """
        hashes, offsets = build_shingle_sets(docs["text"], self.width)
        frequencies = answers(responses, COUNTS_TOPIC, np.uint16)[
            np.unique(hashes, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        unique_counts = np.diff(lengths_to_offsets(frequencies == 1)[offsets])
        base_lengths = np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)

        matches = np.ones(len(docs), np.int32)
        prefixes = [hashes[:0]] * len(docs)
        for row in np.flatnonzero(unique_counts < base_lengths):
            doc_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(frequencies[doc_slice], kind="stable")
            matches[row] = choose_required_matches(
                frequencies[doc_slice][order], base_lengths[row]
            )
            prefixes[row] = hashes[doc_slice][
                order[unique_counts[row] : base_lengths[row] + matches[row] - 1]
            ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                "matches": matches,
                "unique": unique_counts.astype(np.int32),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    np.concatenate(prefixes).view(np.int64),
                ),
            }
        )
