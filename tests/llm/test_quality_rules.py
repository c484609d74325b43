"""Tests for the quality rule cascade: metrics against a brute-force reference, and rule ordering."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from skylift.llm.corpus import read_documents
from skylift.llm.quality_rules import (
    METRICS,
    RULES,
    RuleOutcome,
    apply_rule_cascade,
    order_rules,
    profile_rules,
    quality_rule_verdicts,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support.compare import values
from tests.support.plans import get_physical_plan

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 39)} {generate_text(2, 5)} {generate_text(3, 5)}",
    "symbols": generate_text(4, 40).replace(" ", " # "),
    "word_length": " ".join(generate_text(n, 3).replace(" ", "") for n in range(20)),
    "repeated_lines": "\n".join(f"{generate_text(n, 5)}\nmenu\nhome" for n in range(9)),
    "capitals": generate_text(5, 40).upper(),
    "digits": " ".join(map(str, range(1000, 1040))),
    "exclamations": generate_text(6, 40).replace(" ", "! "),
}


def brute_force(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, "a a a a a a"), (2, "x\n \n \nx\r\nx\vy\nx")]]
)
def test_metrics_handle_edge_case_rows_and_empty_table(spark, rows):
    result_df = apply_rule_cascade(documents(spark, rows), reported=list(METRICS))
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert sort_rows(values(result_df, "doc_id", *METRICS)) == sort_rows(expected)


def test_report_matches_brute_force_without_python_udfs_or_shuffles(spark, small_dir):
    report_df = quality_rule_verdicts(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(report_df))
    texts = dict(values(read_documents(spark, small_dir), "doc_id", "text"))
    for doc_id, *metrics, base_failed, is_kept in report_df.collect():
        num_words, *_, num_repeated = expected = brute_force(texts.pop(doc_id))
        assert tuple(metrics) == expected
        assert base_failed == (num_words < 10 or 5 * num_repeated > num_words)
        assert not (is_kept and base_failed)
    assert not texts


def test_each_rule_rejects_violating_text_regardless_of_order(spark):
    borderline = [
        generate_text(1, 10),
        f"{generate_text(2, 40)} {generate_text(2, 5)} {generate_text(3, 5)}",
    ]
    docs_df = documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *borderline]))
    for order in (list(RULES), list(RULES)[::-1]):
        result_df = apply_rule_cascade(docs_df, order=order).orderBy("doc_id")
        assert values(result_df, "rejected_by") == [*LOW_QUALITY_TEXTS, None, None]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {"empty": "{n_words} = 0", "trap": "assert_true(text <> '') IS NOT NULL"}
    result_df = apply_rule_cascade(
        documents(spark, [(1, ""), (2, "x")]), rules, order=list(rules)
    )
    assert sorted(values(result_df, "doc_id", "kept")) == [(1, False), (2, True)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_outcome(num_docs: int, *failed_rules: str) -> RuleOutcome:
        return RuleOutcome(
            frozenset(failed_rules),
            num_docs,
            {n: num_docs * c for n, c in costs.items()},
        )

    costs = {"slow": 50, "twin": 2, "idle": 1, "quick": 1}
    outcomes = [
        make_outcome(20, "quick", "twin"),
        make_outcome(30, "slow"),
        make_outcome(50),
    ]
    assert order_rules(list(costs), outcomes) == ["quick", "slow", "idle", "twin"]


def test_profiling_measures_selectivity_and_cost(spark):
    rules = {"slow": "{n_repeat_words} > 0", "quick": "doc_id % 2 = 0"}
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 500)} " * (2 - n % 2)) for n in range(40)]
    )
    outcomes = profile_rules(docs_df, rules)
    assert {(len(outcome.failed), outcome.documents) for outcome in outcomes} == {
        (0, 20),
        (2, 20),
    }
    assert order_rules(list(rules), outcomes) == ["quick", "slow"]
