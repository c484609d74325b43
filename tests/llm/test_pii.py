"""Tests for PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylift.llm.corpus import read_documents
from skylift.llm.findings import ProseSampler, one_byte_each
from skylift.llm.pii import (
    RULES,
    bootstrap_examples,
    find_pii,
    fit_pii_model,
    pii_findings,
    find_rule_matches,
)
from skylift.llm.pii_examples import generate_examples
from skylift.llm.semi_crf import OUTSIDE_LABEL, Segments, SemiCrf
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import values

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1.",
    "0255.",
    "256",
    "4111",
    " 1111",
    "0000",
    "-",
    "+1 (",
    "字",
    "٣",
]


def passes(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((n, generate_text(n, 60)) for n in range(30))]
    )
    return fit_pii_model(bootstrap_examples(docs_df))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_rules_match_reference_regexes(text):
    assert [
        finding[:3] for finding in find_rule_matches(one_byte_each(text))
    ] == brute_force(text)


def test_rules_run_in_linear_time_on_long_character_runs():
    text = b"a" * 300_000 + b" @ " + b"0" * 300_000 + b".1.2.3 " + b"7" * 300_000
    assert [finding.kind for finding in find_rule_matches(text)] == ["ip"]


def test_report_matches_reference_regexes_with_few_extra_findings(spark, medium_dir):
    texts = dict(values(read_documents(spark, medium_dir), "doc_id", "text"))
    docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in pii_findings(spark, medium_dir).collect():
        expected = brute_force(texts.pop(doc_id))
        expected_spans = ["%s:%d:%d" % span for span in expected]
        assert counts == [sum(span[0] == kind for span in expected) for kind in RULES]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        docs_with_extra_spans += spans != ",".join(expected_spans)
    assert not texts
    assert docs_with_extra_spans <= 2


def test_crf_redacts_pii_missed_by_rules_without_false_positives(spark, model):
    expected_by_text = {
        "字 call (555) 010-4477 or kim [at] mail [dot] org.": "字 call [PHONE] or [EMAIL].",
        "ask Dr. Lena Moro at 12 Birch Street, SSN 000-12-3456": (
            "ask [PERSON] at [ADDRESS], SSN [SSN]"
        ),
        f"{LONG_TEXT} a@b.de 10.0.0.1": f"{LONG_TEXT} [EMAIL] [IP]",
        "version 2.0 of 2021-03-14 cost $1,250.00, see page 77": None,
    }
    scanned_df = find_pii(
        documents(spark, [*enumerate(expected_by_text), *EDGE_CASE_ROWS]), model
    )
    redacted = values(
        scanned_df.orderBy(scanned_df.doc_id.asc_nulls_last()), "redacted"
    )
    assert redacted == [*expected_by_text.values(), *[None] * len(EDGE_CASE_ROWS)]


def test_exact_match_accuracy_on_held_out_examples(model):
    sampler = ProseSampler([generate_text(1234, 500)])
    sampler.random.seed(1)
    texts, expected = zip(*generate_examples(sampler, 60))
    predictions = model.entities(list(map(one_byte_each, texts)))
    assert (
        np.mean(
            [
                [f[:3] for f in findings] == spans
                for findings, spans in zip(predictions, expected)
            ]
        )
        > 0.97
    )


def test_empty_table_has_no_findings(spark):
    empty_df = documents(spark, [])
    model = fit_pii_model(bootstrap_examples(empty_df, examples_per_kind=1))
    assert find_pii(empty_df, model).count() == 0


def enumerate_segmentations(
    start: int, num_tokens: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield every segmentation into non-entity tokens and entities (two labels, up to two tokens)."""
    if start == num_tokens:
        yield []
    for length, label in [(1, OUTSIDE_LABEL), *itertools.product((1, 2), (1, 2))]:
        if start + length <= num_tokens:
            for rest in enumerate_segmentations(start + length, num_tokens):
                yield [(start, start + length, label), *rest]


@pytest.mark.parametrize("seed", range(8))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end) for start in range(5) for end in (start + 1, start + 2) if end <= 5
    ]
    starts, ends = np.array(spans).T
    segments = Segments(starts, ends - starts, np.arange(len(spans))[:, None])
    crf = SemiCrf(rng.normal(-1, 2, (len(spans), 2)), rng.normal(size=(3, 3)))
    crf.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0

    def score_path(path: list[tuple[int, int, int]]) -> float:
        label_pairs = itertools.pairwise(
            [OUTSIDE_LABEL, *(label for *_, label in path), OUTSIDE_LABEL]
        )
        segment_scores = (
            crf.weights[spans.index((a, b)), label - 1] for a, b, label in path if label
        )
        return sum(segment_scores) + sum(crf.transitions[pair] for pair in label_pairs)

    paths = list(enumerate_segmentations(0, 5))
    best_entities = [
        entity for entity in max(paths, key=score_path) if entity[2] != OUTSIDE_LABEL
    ]
    assert crf.best_segmentation(crf.promising(segments)) == best_entities

    weights = np.exp(list(map(score_path, paths)))
    expected = [
        [weights @ [(*span, k) in p for p in paths] for k in (1, 2)] for span in spans
    ]
    marginals, _ = crf.expectations(np.zeros(len(spans), int), segments)
    assert marginals == pytest.approx(np.array(expected) / weights.sum())
