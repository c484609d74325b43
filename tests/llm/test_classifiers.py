"""Tests for the toxicity and quality classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from skylift.llm.corpus import LABELS, read_training_labels
from skylift.llm.quality_classifier import (
    fit_quality_model,
    fit_word_vectors,
    quality_scores,
    score_quality,
)
from skylift.llm.toxicity import (
    fit_toxicity_model,
    non_negative_risk,
    score_toxicity,
    toxicity_scores,
)
from skylift.sources.tables import read_table
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import values


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.mark.parametrize(
    ("report", "label", "threshold"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_balanced_accuracy_on_held_out_documents(
    spark, medium_dir, report, label, threshold
):
    labels = read_table(spark, medium_dir, LABELS)
    rows = report(spark, medium_dir).join(labels, "doc_id", "left").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    held_out = [row for row in rows if row.held_out]
    recalls = [
        np.mean([row.predicted == k for row in held_out if row[label] == k])
        for k in (0, 1)
    ]
    assert np.mean(recalls) > 0.8


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    ids = values(read_training_labels(spark, small_dir, "toxic"), "doc_id")
    assert ids
    assert not any(map(is_held_out, ids))


def test_risk_is_prior_corrected_and_non_negative():
    confirmed = np.array([True, False, False])
    logits = np.array([1.0, 0.5, -2.0])
    risk, gradient = non_negative_risk(logits, confirmed, prior=0.2)
    clean_loss = np.log1p(np.exp(logits))
    toxic_loss = np.log1p(np.exp(-logits))
    assert risk == pytest.approx(
        0.2 * toxic_loss[0] + clean_loss[1:].mean() - 0.2 * clean_loss[0]
    )
    perturbed = [
        non_negative_risk(logits + 1e-6 * unit, confirmed, 0.2)[0] for unit in np.eye(3)
    ]
    assert gradient == pytest.approx((np.array(perturbed) - risk) / 1e-6, abs=1e-5)

    overfit_risk, gradient = non_negative_risk(
        np.array([9.0, -9.0, -9.0]), confirmed, prior=0.2
    )
    assert overfit_risk >= 0
    assert gradient[0] > 0


def test_detects_unlabelled_toxic_documents(spark):
    # "Grozzle" is a made-up insult. Only half of the documents containing it are labelled toxic.
    suffixes = ["", "r", "d", "face"]
    rows = [
        (n, generate_text(n, 30) + f" Grozzle{suffixes[n % 4]}!" * (n % 5 == 0))
        for n in range(400)
    ]
    confirmed = spark.range(0, 400, 10).toDF("doc_id")
    model = fit_toxicity_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), confirmed, prior=0.2
    )
    unseen = [
        (950, f"{generate_text(950, 30)} GROZZLEST"),
        (951, f"{LONG_TEXT} grozzle"),
    ]
    scored = score_toxicity(documents(spark, [*rows, *unseen, *EDGE_CASE_ROWS]), model)
    scores = dict(values(scored, "doc_id", "score"))
    assert {n for n in [*range(400), 950] if scores[n] >= 0.5} == {
        *range(0, 400, 5),
        950,
    }
    assert scores[951] > scores[905]
    assert 0 <= scores[901] == scores[902] < 0.5


def make_toxic_corpus_with_duplicates(n_duplicates: int) -> list[tuple[int, str]]:
    """Build 400 documents, every fifth one toxic, plus duplicates of the first toxic document."""
    # "Snarfle" and "grozzle" are made-up insults.
    insults = [" snarfle", " grozzle", " grozzle"]
    rows = [
        (n, generate_text(n, 30) + insults[n % 3] * (n % 5 == 0)) for n in range(400)
    ]
    return [*rows, *((1000 + 5 * n, rows[0][1]) for n in range(n_duplicates))]


@pytest.mark.parametrize("shared_ids", [False, True])
def test_detects_toxic_text_duplicated_in_a_third_of_rows(spark, shared_ids):
    rows = make_toxic_corpus_with_duplicates(200)
    if shared_ids:
        rows[400:] = [rows[0], (None, rows[0][1])] * 100
    docs = documents(spark, rows)
    model = fit_toxicity_model(docs, spark.range(0, 400, 10).toDF("doc_id"), prior=0.2)
    flagged = values(score_toxicity(docs, model).filter("score >= 0.5"), "text")
    assert len(flagged) == 80 + 200
    assert set(flagged) == {text for _, text in rows[:400:5]}


def test_duplicates_do_not_count_toward_training_sample_limits(spark):
    def fit_and_score(n_duplicates: int) -> list[float]:
        docs = documents(spark, make_toxic_corpus_with_duplicates(n_duplicates))
        confirmed = docs.filter("doc_id % 10 = 0")
        model = fit_toxicity_model(
            docs, confirmed, 0.2, most_confirmed=30, most_unlabelled=200
        )
        return list(
            model.probabilities(
                pa.array([text for _, text in make_toxic_corpus_with_duplicates(0)])
            )
        )

    assert fit_and_score(200) == fit_and_score(0)


def test_labelled_duplicates_do_not_affect_prior_or_scores(spark, tmp_path):
    def fit_and_score(n_duplicates: int) -> dict[int, float]:
        docs = documents(spark, make_toxic_corpus_with_duplicates(n_duplicates))
        directory = tmp_path / str(n_duplicates)
        docs.selectExpr("doc_id", "text").write.parquet(
            f"{directory}/documents.parquet"
        )
        labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").filter(
            "doc_id % 2 = 0"
        )
        labels.write.parquet(f"{directory}/labels.parquet")
        originals = toxicity_scores(spark, str(directory)).filter("doc_id < 400")
        return dict(values(originals, "doc_id", "score"))

    assert fit_and_score(200) == fit_and_score(0)


@pytest.mark.parametrize(("words", "least_terms"), [(7000, 1 << 15), (95_000, 1 << 19)])
def test_long_near_duplicates_do_not_displace_rare_toxic_terms(
    spark, words, least_terms
):
    # The text is random letters, and "snarfle" is a made-up insult.
    rng = Random(0)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(words)
    )
    texts = [f"{long_text} {n}" for n in range(4)]
    texts += [generate_text(n, 30) + " snarfle" * (n < 3) for n in range(400)]
    confirmed = spark.range(7).toDF("doc_id")
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), confirmed, 7 / len(texts)
    )
    eval_texts = pa.array(
        [long_text, f"{generate_text(950, 30)} snarfle", generate_text(950, 30)]
    )
    assert list(model.probabilities(eval_texts) >= 0.5) == [True, True, False]
    assert len(model.weights) > least_terms


def test_quality_model_separates_junk_from_prose_and_scores_edge_cases(spark):
    # Synthetic junk: either a single repeated word or text with a high symbol ratio.
    def make_text(n: int) -> str:
        junk_texts = [
            f"{generate_text(n, 1, 200)} " * 40,
            generate_text(n, 40, 200).replace(" ", "### "),
        ]
        return junk_texts[n % 4] if n % 4 < 2 else generate_text(n, 40, 200)

    docs = documents(spark, [*((n, make_text(n)) for n in range(300)), *EDGE_CASE_ROWS])
    labels = [
        *((n, int(n % 4 >= 2)) for n in range(200)),
        (2, 1),
        (3, None),
        (None, 0),
        (9999, 0),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    scored = values(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == 300 + len(EDGE_CASE_ROWS)
    assert all((scores[n] >= 0.5) == (n % 4 >= 2) for n in range(200, 300))
    assert [scores[n] for n in (901, 902, 903)] == [0, 0, 0]
    assert all(0 <= score <= 1 for _, score in scored)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    pets = ("cat", "dog")
    texts = [
        f"{generate_text(n % 9, 1)} {pet} {generate_text(n % 7, 1)}"
        for n in range(60)
        for pet in pets
    ]
    texts += [
        f"{generate_text(100 + n, 1)} tax {generate_text(200 + n, 1)}"
        for n in range(60)
    ]
    vectors = fit_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, tax = vectors.pool(pa.array(["cat", "dog", "tax"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog > 0.99 > 0.6 > cat @ tax


def test_models_fit_on_empty_input_predict_base_rate(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "some words")])
    no_labels = spark.createDataFrame([], "doc_id long, label int")
    toxicity = fit_toxicity_model(empty_docs, no_labels, prior=0.1)
    quality = fit_quality_model(empty_docs, no_labels)
    assert values(score_toxicity(single_doc, toxicity), "score") == [0.1]
    assert values(score_quality(single_doc, quality), "score") == [0.5]
    assert (
        score_toxicity(empty_docs, toxicity).count()
        == score_quality(empty_docs, quality).count()
        == 0
    )
