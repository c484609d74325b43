"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
from random import Random
from unittest import mock

import numpy as np
import pytest

from skylift.llm import jaccard_join
from skylift.llm.corpus import read_documents
from skylift.llm.jaccard_join import deduplicate_by_group, find_near_duplicate_groups
from skylift.llm.shingles import MAX_PREFIX_MATCHES, choose_required_matches
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    Row,
    documents,
    sort_rows,
    generate_text,
)
from tests.support.compare import values
from tests.support.plans import get_physical_plan


def brute_force(rows: list[Row], width: int, percent: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, x), (right_id, y) in itertools.combinations(shingle_sets, 2):
        overlap = len(x & y)
        if (
            overlap
            and None not in (left_id, right_id)
            and 100 * overlap >= percent * len(x | y)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        new_words = generate_text(rng.getrandbits(30), rng.randint(0, 1)).split()
        words[pos : pos + rng.randint(0, 1)] = new_words
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "percent", "crowded", "tile"),
    [(3, 90, 8, 2048), (5, 80, 1000, 3), (1, 60, 2, 5)],
)
def test_groups_of_edited_texts_match_brute_force(spark, width, percent, crowded, tile):
    rng = Random(percent)
    sizes = (2, 6, 25, 60, 90, 150)
    texts = [
        generate_text(seed, n_words, vocabulary=60)
        for seed, n_words in enumerate(sizes)
    ]
    for _ in range(300):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 3)))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    options = {
        "shingle_words": width,
        "percent": percent,
        "crowded": crowded,
        "tile": tile,
    }
    groups = find_near_duplicate_groups(
        documents(spark, rows), chunk_bytes=60_000, **options
    )
    assert sort_rows(groups.collect()) == brute_force(rows, width, percent)


def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    words = generate_text(1, 14).split()
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, "\n".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, ""),
        (950, LONG_TEXT[5000:]),
    ]
    docs = documents(spark, rows)
    groups = find_near_duplicate_groups(docs)
    assert sort_rows(groups.collect()) == brute_force(rows, 5, 80)
    deduplicated = deduplicate_by_group(docs, groups).orderBy("doc_id")
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [None, None, 1, 3, 4, 6, *range(901, 908)]


def test_deduplicates_in_single_pass_when_ids_are_unique(spark):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, "other"), (None, "same")])
    members = [(1, 1), (2, 1), (3, 3), (None, None)]
    groups = spark.createDataFrame(members, "doc_id long, component_id long")
    deduplicated = deduplicate_by_group(docs, groups)
    assert "Union" not in get_physical_plan(deduplicated)
    assert values(deduplicated.orderBy("doc_id"), "doc_id") == [None, 1, 3]


def test_links_connect_only_representatives_of_exact_duplicates(spark):
    words = generate_text(1, 104).split()
    rows = [
        (n, " ".join(words[offset:])) for n, offset in enumerate((0, 0, 10, 20, 21, 90))
    ]
    links, members = jaccard_join.find_near_duplicate_links(documents(spark, rows))
    assert sorted(values(links, "other", "doc")) == [
        (0, 2),
        (0, 3),
        (2, 3),
        (2, 4),
        (3, 4),
    ]
    assert values(members.orderBy("doc_id"), "representative") == [0, 0, 2, 3, 4, 5]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_verification_count_is_linear_for_large_near_duplicate_group(spark):
    rows = [
        (n, apply_random_edits(generate_text(0, 300), Random(n), 2)) for n in range(500)
    ]
    original_method = jaccard_join._PrefixFilterJoin.verified
    patcher = mock.patch.object(
        jaccard_join._PrefixFilterJoin,
        "verified",
        autospec=True,
        side_effect=original_method,
    )
    with patcher as spy:
        groups = find_near_duplicate_groups(documents(spark, rows))
    assert set(values(groups, "component_id")) == {0}
    assert sum(call.args[1].count() for call in spy.call_args_list) < 2 * len(rows)


def test_prefix_grows_with_verification_cost_and_excludes_frequent_shingles():
    short = choose_required_matches(np.full(20, 5), 3)
    long = choose_required_matches(np.full(3000, 5), 301)
    assert 1 < short < long <= MAX_PREFIX_MATCHES
    assert choose_required_matches(np.array([1, 2, *[60_000] * 10]), 2) == 1
    assert choose_required_matches(np.array([7]), 1) == 1


def test_report_matches_brute_force(spark, small_dir):
    rows = values(read_documents(spark, small_dir), "doc_id", "text")
    report = jaccard_join.jaccard_components(spark, small_dir)
    assert sort_rows(report.collect()) == brute_force(rows, 3, 90)
