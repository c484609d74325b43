"""Vectorised word splitting and hashing over texts stored in a contiguous UTF-8 buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylift.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SLICE_BYTES = 1 << 19
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to its first matching pattern (1-based), or 0 if none."""
    table = bytearray(256)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for match in re.finditer(pattern, bytes(range(256))):
            table[match.start()] = class_id
    return bytes(table)


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words in a buffer. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary column, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> TextBuffer:
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return TextBuffer(self.data.lower(), self.offsets)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, byte_classes: bytes) -> WordSpans:
        """Split each text into maximal runs of same-class bytes. Class 0 marks delimiters."""
        class_ids = self.translated(byte_classes)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return WordSpans(
            starts, boundaries[word_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        windows = uint64_windows(self.data)
        lengths = words.ends - words.starts
        acc = mix64(windows[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        acc += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_word_ids = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        masks = LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        chunks = (
            mix64(windows[words.starts[word_ids] + offsets] & masks)
            + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        acc[long_word_ids] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(chunk_counts)[:-1]
        )
        return mix64(acc)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` of text so working arrays fit in the CPU cache."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in blocks(lengths_to_offsets(lengths), target_bytes)
    )


def to_code_point_positions(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in a UTF-8 text to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
