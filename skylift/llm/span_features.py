"""Candidate span generation and span-level features for PII detection.

Tokens are runs of letters, digits or punctuation. A candidate has at most ``MAX_SPAN_TOKENS``
tokens and contains an anchor: a number, an "@", a bracketed "at", or a title such as "Dr".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from skylift.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from skylift.llm.semi_crf import FEATURE_BITS, Segments
from skylift.llm.texts import TextBuffer, build_byte_classes

MAX_SPAN_TOKENS = 14

# Cue words with dedicated token shapes: personal titles, street suffixes and spelled-out symbols.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
)
_CUE_WORDS = (TITLES, STREET_SUFFIXES, ("at",), ("dot",))

# Every text that contains an anchor matches this pattern.
PREFILTER_PATTERN = rf"[0-9@]|[\[(]at[\])]|{'|'.join(TITLES)}"

# "+" and "(" can start a phone number, so they get separate classes from other punctuation.
_LETTERS, _DIGITS, _PLUS, _BRACKET = range(1, 5)
_TOKEN_BYTE_CLASSES = build_byte_classes(
    rb"[A-Za-z\xC0-\xFF]", rb"[0-9]", rb"\+", rb"\(", rb"[^\x20\x09-\x0D]"
)
_LOWER, _CAPITAL, _TITLE, _STREET, _AT, _DOT, _NUMBER = range(1, 8)
_MAX_NUMBER_LENGTH = 20
_SPAN_START_BATCH_SIZE = 4096


def _hash_words(words: Sequence[str]) -> np.ndarray:
    texts = TextBuffer.of(pa.array(words))
    return texts.hashes(texts.words(_TOKEN_BYTE_CLASSES))


_CUE_HASHES = [_hash_words(words) for words in _CUE_WORDS]


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined = mix64(combined + part.astype(np.uint64) + GOLDEN_RATIO_64)
    return combined


class Tokens:
    """Tokens for a batch of texts with one byte per character, indexed across the whole batch."""

    def __init__(self, values: Sequence[bytes]) -> None:
        texts = TextBuffer.of(pa.array(values, pa.large_binary()))
        words = texts.words(_TOKEN_BYTE_CLASSES)
        data = np.frombuffer(texts.data + b" ", np.uint8)
        self.starts = words.starts
        self.ends = words.ends
        self.text_starts = texts.offsets
        self.owners = offsets_to_segment_ids(words.offsets)
        self.classes = texts.translated(_TOKEN_BYTE_CLASSES)[words.starts]
        self.first_bytes = data[words.starts]
        self.names = texts.ascii_lower().hashes(words)

        self.spaced = np.ones(len(self.starts) + 1, bool)
        self.spaced[1:-1] = self.starts[1:] > self.ends[:-1]
        self.spaced[words.offsets] = True
        self.lines = (
            np.searchsorted(np.flatnonzero(data == ord("\n")), self.starts)
            + self.owners
        )
        self.shapes = self._shapes_of(texts.hashes(words))

        at_signs = np.searchsorted(self.ends, np.flatnonzero(data == ord("@")), "right")
        prev_bytes = data[self.starts - 1]
        next_bytes = data[self.ends]
        is_bracketed = np.isin(prev_bytes, list(b"[(")) & np.isin(
            next_bytes, list(b"])")
        )
        self.is_at = (
            (self.shapes == _AT) & is_bracketed & ~self.spaced[:-1] & ~self.spaced[1:]
        )
        self.is_at[at_signs] = True
        self.digits = data[(data >= ord("0")) & (data <= ord("9"))] - ord("0")

    def _shapes_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return token shapes: case or cue for words, length for numbers, hash for punctuation."""
        lengths = np.minimum(self.ends - self.starts, _MAX_NUMBER_LENGTH)
        case = np.where(self.first_bytes & 0x20, _LOWER, _CAPITAL)
        shapes = np.where(self.classes == _DIGITS, _NUMBER + lengths, case).astype(
            np.uint64
        )
        for shape, cue_hashes in zip(
            (_TITLE, _STREET, _AT, _DOT), _CUE_HASHES, strict=True
        ):
            shapes[np.isin(hashes, cue_hashes)] = shape
        return np.where(self.classes <= _DIGITS, shapes, hashes)

    def segments(self) -> Iterator[Segments]:
        """Yield candidate spans in bounded batches. Spans never cross lines or split "ab12"."""
        is_anchor = (self.classes == _DIGITS) | self.is_at | (self.shapes == _TITLE)
        anchor_counts = lengths_to_offsets(is_anchor)
        num_tokens = len(is_anchor)
        is_alnum = self.classes <= _DIGITS
        is_mid_word = (
            ~self.spaced & np.append(False, is_alnum) & np.append(is_alnum, False)
        )
        can_start = (
            is_alnum | np.isin(self.classes, (_PLUS, _BRACKET))
        ) & ~is_mid_word[:-1]
        can_end = is_alnum & ~is_mid_word[1:]

        anchor_in_range = (
            anchor_counts[
                np.minimum(np.arange(num_tokens) + MAX_SPAN_TOKENS, num_tokens)
            ]
            > anchor_counts[:-1]
        )
        all_starts = np.flatnonzero(can_start & anchor_in_range)
        extract_features = _SpanFeatureExtractor(self)
        for offset in range(0, len(all_starts), _SPAN_START_BATCH_SIZE):
            starts = all_starts[offset : offset + _SPAN_START_BATCH_SIZE, None]
            positions = starts + np.arange(MAX_SPAN_TOKENS)
            last_idx = np.minimum(positions, num_tokens - 1)
            valid = (
                (positions < num_tokens)
                & can_end[last_idx]
                & (anchor_counts[last_idx + 1] > anchor_counts[starts])
            )
            valid &= self.lines[last_idx] == self.lines[starts]
            first_idx = np.broadcast_to(starts, valid.shape)[valid]
            last_idx = last_idx[valid]
            yield Segments(
                first_idx,
                last_idx - first_idx + 1,
                extract_features(first_idx, last_idx),
            )


class _SpanFeatureExtractor:
    """Computes the features of any span in constant time, using prefix sums over the tokens."""

    def __init__(self, tokens: Tokens) -> None:
        self.tokens = tokens
        is_number = tokens.classes == _DIGITS
        lengths = tokens.ends - tokens.starts
        self.digits = lengths_to_offsets(lengths * is_number)
        self.words = lengths_to_offsets(tokens.classes == _LETTERS)
        self.spaces = lengths_to_offsets(tokens.spaced)
        self.at_signs = lengths_to_offsets(tokens.is_at)
        self.rough_shapes = np.where(is_number, np.uint64(_NUMBER), tokens.shapes)

        padded = np.append(tokens.digits, [0, 0, 0]).astype(np.int64)
        leading = padded[self.digits[:-1, None] + np.arange(3)] @ [100, 10, 1]
        self.over_255 = lengths_to_offsets(
            is_number & ((lengths > 3) | (lengths == 3) & (leading > 255))
        )
        doubled = 2 * padded - 9 * (padded > 4)
        is_odd = np.arange(len(padded)) % 2
        self.luhn = np.array(
            [lengths_to_offsets(np.where(is_odd == k, doubled, padded)) for k in (0, 1)]
        )

        # Polynomial rolling hash: the difference of two prefix sums, rescaled to the span's start.
        powers = np.cumprod(np.full(len(lengths), GOLDEN_RATIO_64))
        self.inverse_powers = np.cumprod(
            np.full(len(lengths), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), "u8")
        )
        self.patterns = [
            np.append(
                np.uint64(0),
                np.cumsum(_combine_hashes(shapes, tokens.spaced[1:]) * powers),
            )
            for shapes in (tokens.shapes, self.rough_shapes)
        ]

    def _beside(
        self, values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the value ``offset`` tokens away from each index, or 0 if outside the line."""
        lines = self.tokens.lines
        neighbours = np.clip(indices + offset, 0, len(self.tokens.lines) - 1)
        return values[neighbours] * (
            (neighbours == indices + offset) & (lines[neighbours] == lines[indices])
        )

    def __call__(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        tokens = self.tokens
        rough_shapes = self.rough_shapes
        ends = last_idx + 1

        def count_in_span(
            prefix_sums: np.ndarray, max_count: int, skip: int = 0
        ) -> np.ndarray:
            return np.minimum(
                prefix_sums[ends] - prefix_sums[first_idx + skip], max_count
            )

        exact_pattern, rough_pattern = (
            _combine_hashes(
                (prefix_sums[last_idx] - prefix_sums[first_idx])
                * self.inverse_powers[first_idx],
                shapes[last_idx],
            )
            for prefix_sums, shapes in zip(self.patterns, (tokens.shapes, rough_shapes))
        )
        num_digits = count_in_span(self.digits, _MAX_NUMBER_LENGTH + 1)
        num_words = count_in_span(self.words, 4)
        num_at_signs = count_in_span(self.at_signs, 2)
        num_spaces = count_in_span(self.spaces, 5, skip=1)
        first_digit = self.digits[first_idx]
        end_digit = self.digits[ends]
        checksum = (
            self.luhn[end_digit % 2, end_digit] - self.luhn[end_digit % 2, first_digit]
        )
        is_card_like = (
            (checksum % 10 == 0)
            & (num_digits >= 13)
            & (num_digits <= 19)
            & (num_words == 0)
        )
        summary_hash = _combine_hashes(num_digits // 3, num_words > 0, num_at_signs)
        prev_shape = self._beside(rough_shapes, first_idx, -1)
        next_shape = self._beside(rough_shapes, last_idx, 1)
        space_after_next = self._beside(tokens.spaced, last_idx, 2)
        features = [
            exact_pattern,
            rough_pattern,
            _combine_hashes(rough_pattern, count_in_span(self.over_255, 1)),
            _combine_hashes(exact_pattern, is_card_like),
            _combine_hashes(is_card_like, num_digits >= 13),
            _combine_hashes(num_digits, num_words, rough_shapes[first_idx]),
            _combine_hashes(
                num_at_signs,
                num_spaces,
                rough_shapes[last_idx],
                self._beside(rough_shapes, last_idx, -1),
            ),
            _combine_hashes(
                prev_shape, tokens.spaced[first_idx], rough_shapes[first_idx]
            ),
            _combine_hashes(
                rough_shapes[last_idx],
                tokens.spaced[ends],
                next_shape,
                space_after_next,
            ),
            _combine_hashes(summary_hash, self._beside(tokens.names, first_idx, -1)),
            _combine_hashes(summary_hash, self._beside(tokens.names, first_idx, -2)),
        ]
        salted_features = np.column_stack(features) + np.arange(
            len(features), dtype=np.uint64
        )
        return (mix64(salted_features) >> 64 - FEATURE_BITS).astype(np.int32)
