"""Tests for sequence packing: comparison with naive best-fit decreasing, and token round trips."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylift.llm.packing import (
    assign_slots,
    build_sequences,
    tokenize_and_split,
    packing_layout,
    plan_slots,
)
from skylift.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support.compare import values

EDGE_CASE_FRAGMENTS = ["'s", "  ", "\n\n", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.text(max_size=9) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, parts):
    assert encoder.encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encoder_falls_back_for_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert Encoder.from_file(path).encode("Two  Words").tolist() == expected


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_naive_best_fit_decreasing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if candidates := [used for used in expected if used + length <= 24]:
            expected[expected.index(max(candidates))] += length
        else:
            expected.append(length)

    sequence_lengths = Counter()
    for run in plan_slots(histogram, capacity=24):
        for slot in range(run.end_rank - run.first_rank):
            sequence_id = run.first_sequence + slot // run.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + slot % run.per_sequence * run.slot_length
            )
            sequence_lengths[sequence_id] += run.slot_length
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**9 + length for length in range(1, 2049)})) < 10_000
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, *((n, "a" + " a" * n) for n in range(260))]]
)
def test_documents_round_trip_through_packed_sequences(spark, encoder, plain_ids, rows):
    assignments = assign_slots(
        tokenize_and_split(documents(spark, rows), encoder, capacity=128), capacity=128
    )
    sequences = dict(values(build_sequences(assignments), "sequence_id", "ids"))
    assert all(len(ids) <= 128 * TOKEN_ID_DTYPE.itemsize for ids in sequences.values())

    actual, expected = [], []
    for chunk in assignments.drop("ids").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], TOKEN_ID_DTYPE)[
            chunk.offset :
        ][: chunk.length]
        assert zlib.crc32(ids) == chunk.ids_crc32
        actual.append((chunk.doc_id, chunk.piece, chunk.start, ids.tolist()))
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        bounds = itertools.pairwise(
            [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        )
        expected += [
            (doc_id, n, start, ids[start:end]) for n, (start, end) in enumerate(bounds)
        ]
    assert sort_rows(actual) == sort_rows(expected)


def test_duplicate_documents_are_assigned_consecutive_slots(spark, encoder):
    docs = documents(spark, [(n, generate_text(0, 3)) for n in range(500)])
    assignments = assign_slots(tokenize_and_split(docs, encoder)).collect()
    length = assignments[0].length
    slots = [
        chunk.sequence_id * (2048 // length) + chunk.offset // length
        for chunk in assignments
    ]
    assert sorted(slots) == list(range(500))


def test_layout_is_contiguous_and_near_optimal(spark, medium_dir):
    sequence_lengths = Counter()
    for chunk in packing_layout(spark, medium_dir).orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048 + 1
