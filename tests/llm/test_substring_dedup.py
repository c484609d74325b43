"""Tests for substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylift.llm.burrows_wheeler import bounded_lcp_array, suffix_array
from skylift.llm.corpus import read_documents
from skylift.llm.substring_dedup import remove_repeated_substrings, repeated_substrings
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, Row, documents, sort_rows
from tests.support.compare import records, values
from tests.support.plans import get_executed_plan


def brute_force(rows: list[Row], window: int) -> list[tuple]:
    def doc_id_key(row: Row) -> float:
        return np.inf if row[0] is None else row[0]

    seen_windows, results = set(), []
    for _, group in itertools.groupby(sorted(rows, key=doc_id_key), doc_id_key):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                group_windows.add(data[start : start + window])
                if data[start : start + window] in seen_windows:
                    duplicate_mask[start : start + window] = b"x" * window
            kept_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append(
                (
                    doc_id,
                    len(data),
                    [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                    kept_bytes,
                )
            )
        seen_windows |= group_windows
    return sort_rows(results)


def run_substring_dedup(spark, rows: list[Row], **options: int) -> list[tuple]:
    return sort_rows(
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(s.values()) for s in row["spans"]],
            row["kept"],
        )
        for row in records(
            remove_repeated_substrings(documents(spark, rows), **options)
        )
    )


@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=6), st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_brute_force(strings, threshold):
    count = len(strings)
    symbols = [
        s
        for n, text in enumerate(strings)
        for s in (*(count + b for b in text.encode()), n)
    ]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == order

    bwt = np.array(
        [max(symbols[start - 1] - count + 1, 0) for start in order], np.uint16
    )
    common_prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in zip(order, order[1:])
    ]
    expected = [0, *(min(len(prefix), threshold) for prefix in common_prefixes)]
    assert bounded_lcp_array(bwt, threshold).tolist() == expected


@pytest.mark.parametrize(
    ("window", "crowded"), [(50, 8192), (50, 3), (7, 20), (90, 8192)]
)
def test_random_overlapping_texts_match_brute_force(spark, window, crowded):
    rng = Random(window + crowded)
    source = "".join(rng.choices("abé \0", k=600))

    def generate_fragment() -> str:
        substring = source[rng.randrange(600) :][: rng.randrange(250)]
        return rng.choice([substring, "ab" * rng.randrange(80), str(rng.random())])

    rows = [
        (
            rng.randrange(-40, 40),
            generate_fragment() + generate_fragment() + generate_fragment(),
        )
        for _ in range(60)
    ]
    options = {"window": window, "crowded": crowded, "chunk_bytes": 7000}
    assert run_substring_dedup(spark, rows, **options) == brute_force(rows, window)


def test_match_requires_full_window_in_single_earlier_document(spark):
    text = "".join(map(chr, range(48, 123)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text[:49]),
        (4, text[:50]),
        (5, text),
        (6, text),
    ]
    assert [row[2] for row in run_substring_dedup(spark, rows)] == [
        [],
        [],
        [],
        [],
        [(0, 50)],
        [(0, 75)],
    ]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (950, LONG_TEXT[9:200_000]), (951, "z" * 50)]]
)
def test_handles_edge_case_rows_and_empty_table(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force(rows, 50)


def test_report_matches_brute_force_and_scans_input_once(spark, small_dir):
    rows = values(read_documents(spark, small_dir), "doc_id", "text")
    report_df = repeated_substrings(spark, small_dir)
    assert get_executed_plan(report_df).count("FileScan") == 1
    assert sort_rows(report_df.collect()) == sort_rows(
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, kept_bytes in brute_force(rows, 50)
    )
