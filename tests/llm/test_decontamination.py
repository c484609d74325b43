"""Tests for benchmark contamination detection, using handwritten cases and reference SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylift.llm.decontamination import (
    BenchmarkMatcher,
    benchmark_contamination,
    find_contamination,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.support.compare import assert_matches_sql, records, values
from tests.support.plans import get_physical_plan

BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[10:])),
    (10, "Short, one"),
    (3, " ".join(LONG_TEXT.split()[-13:])),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "-".join(BENCHMARK_WORDS[:12])),
    (2, ", ".join(BENCHMARK_WORDS[5:25]).upper()),
    (3, f"short one {generate_text(2, 38)}"),
    (4, f"short one {generate_text(2, 39)}"),
    (5, "no id; short ones, short_one short one"),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_report_matches_sql(spark, small_dir):
    report = benchmark_contamination(spark, small_dir)
    assert_matches_sql(report, "benchmark_contamination", small_dir)


@pytest.mark.parametrize(
    ("rows", "items"), [(ROWS, BENCHMARK_ITEMS), (ROWS[-3:], []), ([], BENCHMARK_ITEMS)]
)
def test_edge_cases_and_empty_tables_match_sql(spark, tmp_path, rows, items):
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    pq.write_table(benchmark(spark, items).toArrow(), tmp_path / "benchmark.parquet")
    report = benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(report, "benchmark_contamination", tmp_path)
    contaminated = set(values(report.filter("contaminated"), "doc_id"))
    assert contaminated == ({2, 3, 5} if rows and items else set())


def test_question_and_answer_spans_index_into_original_text(spark):
    text = "Ünï 😀 code: WHAT is\n2+2?? It's… Four, I think."
    columns = ["item_id", "question", "answer"]
    items = spark.createDataFrame([("q", "What is 2 + 2", "four")], columns)
    docs = documents(spark, [(1, text)])
    (row,) = records(
        find_contamination(docs, items, text_columns=["question", "answer"])
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHAT is\n2+2",
        "Four",
    ]
    assert (row["n_hit"], row["item_ids"], row["score"]) == (5, ["q"], "mine")


def test_multi_pass_scan_of_large_benchmark_matches_single_pass(spark):
    docs = documents(spark, ROWS)
    items = benchmark(spark, BENCHMARK_ITEMS)
    single_pass = find_contamination(docs, items)
    multi_pass = find_contamination(docs, items, automaton_bytes=190)
    assert "Join" in get_physical_plan(multi_pass)
    assert "Join" not in get_physical_plan(single_pass)
    assert sort_rows(multi_pass.collect()) == sort_rows(single_pass.collect())


WORD_LIST_STRATEGY = st.lists(st.sampled_from(["a", "ab"]), max_size=30)


@given(
    st.lists(WORD_LIST_STRATEGY, max_size=5),
    WORD_LIST_STRATEGY,
    st.integers(0, 9),
    st.integers(1, 14),
)
def test_anchor_search_matches_brute_force(items, filler, offset, window):
    words = [
        word for item in items for word in [*item[offset:], *filler[:offset]]
    ] + filler
    matched_positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        width = min(window, len(item))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))

    matcher = BenchmarkMatcher(
        [(str(item_id), " ".join(item)) for item_id, item in enumerate(items)], window
    )
    n_words, item_ids, spans = matcher.scan(" ".join(words).encode())
    assert (n_words, item_ids) == (len(words), sorted(matched_ids))
    assert [pos for start, end, *_ in spans for pos in range(start, end)] == sorted(
        matched_positions
    )


def test_automaton_size_is_bounded_by_total_text_length():
    items = [(str(item_id), generate_text(item_id, 200)) for item_id in range(50)]
    n_nodes = BenchmarkMatcher(items, 13).automaton.get_stats()["nodes_count"]
    assert n_nodes <= sum(len(text) for _, text in items)


def test_shared_boilerplate_causes_no_false_matches():
    phrase = "which of the following is true about"
    items = [
        (str(item_id), f"{phrase} {generate_text(item_id, 20)}")
        for item_id in range(2000)
    ]
    matcher = BenchmarkMatcher(items, 13)
    assert matcher.scan(f"{phrase} nothing ".encode() * 5000) == (40_000, [], [])
    assert matcher.scan(items[77][1].encode())[:2] == (27, ["77"])


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="positive"):
        find_contamination(documents(spark, []), benchmark(spark, []), window=0)
