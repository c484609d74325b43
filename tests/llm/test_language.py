"""Tests for language identification, using held-out documents and synthetic languages."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skylift.llm.corpus import read_documents
from skylift.llm.language import (
    LanguageBloomFilters,
    fit_language_filters,
    identify_languages,
    language_predictions,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import values


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    predictions = language_predictions(spark, medium_dir).join(docs, "doc_id")
    rows = predictions.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97


def test_handles_more_than_eight_languages_ties_and_edge_cases(spark):
    def make_text(language: int, seed: int) -> str:
        letters = [chr(0x430 + 3 * language + n) for n in range(3)]
        return "".join(Random(seed).choices([*letters, " "], k=400))

    training = [(f"l{n}", make_text(n, 0)) for n in range(10)]
    training += [("twin", generate_text(0, 900)), ("plain", generate_text(0, 900))]
    training += [(None, "x"), ("mute", None), ("numbers", "1")]
    filters = fit_language_filters(
        spark.createDataFrame(training, "lang string, text string")
    )
    rows = [
        *((n, make_text(n, 1).upper()) for n in range(10)),
        (10, "12 + 3 €"),
        *EDGE_CASE_ROWS,
    ]
    predictions = (
        identify_languages(documents(spark, rows), filters).drop("text").collect()
    )
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows)
    assert [predictions_by_id[n][0] for n in range(10)] == [f"l{n}" for n in range(10)]
    assert {predictions_by_id[n] for n in (10, 901, 902, 903)} == {("und", 0)}
    assert predictions_by_id[905] == ("plain", pytest.approx(0.5, abs=0.01))
    assert predictions_by_id[904][0] in filters.languages


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(documents(spark, []))
    predictions = identify_languages(documents(spark, [(1, "word")]), filters)
    assert values(predictions, "lang_pred") == ["und"]
    assert identify_languages(documents(spark, []), filters).count() == 0


def test_hit_counts_are_corrected_for_bloom_filter_false_positives():
    noise = (np.random.default_rng(0).random((1, 1 << 16)) < 0.8).astype(np.uint8)
    filters = LanguageBloomFilters(["noise"], noise)
    text = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert filters.false_positive_rates[0] == pytest.approx(0.8**3, abs=0.02)
    assert filters.true_hits(pa.array([text]))[0, 0] < 0.05 * len(text)
