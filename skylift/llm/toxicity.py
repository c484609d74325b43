"""Train a toxicity classifier with positive-unlabelled (PU) learning, without clean examples.

Moderation provides confirmed positives; the rest of the corpus is unlabelled, not clean. Given the
class prior, the loss on clean documents can be estimated as the loss on unlabelled documents minus
the prior-weighted loss on toxic ones. A flexible model drives this estimate below zero by
overfitting, so it is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in binary term features: words, plus their stems to cover inflected forms.
Training texts are deduplicated so that exact duplicates can't make a toxic word look common.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.llm.arrays import offsets_to_segment_ids, sorted_distinct
from skylift.llm.corpus import (
    bounded_sample,
    held_out,
    resolve_labels,
    read_documents,
    read_training_labels,
    build_prediction_report,
)
from skylift.llm.learning import Adam, sigmoid
from skylift.llm.tasks import Batches, aggregate_to_array, annotate, iter_text_slices
from skylift.llm.texts import ALPHANUMERIC, LOW_BYTE_MASKS, TextBuffer, uint64_windows
from skylift.operators.joins import broadcast_if_small
from skylift.session import materialize

TOXIC_THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7, 8)
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
# L1 penalty: a term must explain this fraction of one confirmed document to keep a nonzero weight.
_REGULARISATION_STRENGTH = 0.1


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the integer key and text index of every word and stem, and each text's word count."""
    buffer = TextBuffer.of(pc.utf8_lower(texts))
    words = buffer.words(ALPHANUMERIC)
    word_text_ids = offsets_to_segment_ids(words.offsets)
    lengths = words.ends - words.starts
    prefixes = uint64_windows(buffer.data)[words.starts]
    terms = [buffer.hashes(words)]
    text_ids = [word_text_ids]
    for stem_length in _STEM_BYTES:
        word_ids = np.flatnonzero(lengths >= stem_length)
        terms.append(prefixes[word_ids] & LOW_BYTE_MASKS[stem_length])
        text_ids.append(word_text_ids[word_ids])
    return (
        np.concatenate(terms).view(np.int64),
        np.concatenate(text_ids),
        np.diff(words.offsets),
    )


@dataclass(frozen=True)
class DocumentTermMatrix:
    """A sparse COO matrix: text ``texts[i]`` has term ``terms[i]``. ``lengths`` are word counts."""

    texts: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray

    @cached_property
    def length_features(self) -> np.ndarray:
        """Intercept and log-length features, which discount incidental matches in long texts."""
        return np.stack([np.ones(len(self.lengths)), np.log1p(self.lengths / 100)])

    def logits(self, weights: np.ndarray, length_weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(self.texts, weights[self.terms], len(self.lengths))
        return term_logits + np.sum(
            length_weights[:, None] * self.length_features, axis=0
        )


@dataclass(frozen=True)
class Vocabulary:
    """A set of terms, where each term's id is its index in ``keys``."""

    keys: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def presence(self, texts: pa.Array) -> DocumentTermMatrix:
        terms, text_ids, word_counts = _extract_terms(texts)
        term_ids = self._index.get_indexer(terms)
        in_vocabulary = np.flatnonzero(term_ids >= 0)
        packed_pairs = sorted_distinct(
            text_ids[in_vocabulary] << 32 | term_ids[in_vocabulary]
        )
        return DocumentTermMatrix(
            packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, word_counts
        )

    def describe(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matrix = self.presence(texts)
        offsets = np.searchsorted(matrix.texts, np.arange(len(texts) + 1))
        return (
            pa.ListArray.from_arrays(offsets, matrix.terms.astype(np.int32)),
            matrix.lengths,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over term presence and text length."""

    vocabulary: Vocabulary
    weights: np.ndarray
    length_weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = self.vocabulary.presence(texts).logits(
            self.weights, self.length_weights
        )
        return sigmoid(logits).round(9)


def non_negative_risk(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected logistic risk and the gradient to descend for each logit.

    If the estimated risk on clean documents is negative, the step only raises that estimate.
    """
    toxic_weights = is_confirmed * (prior / is_confirmed.sum())
    clean_weights = ~is_confirmed / (~is_confirmed).sum() - toxic_weights
    clean_loss = np.logaddexp(0, logits)
    scores = sigmoid(logits)
    toxic_risk = np.sum(toxic_weights * (clean_loss - logits))
    clean_risk = np.sum(clean_weights * clean_loss)
    if clean_risk < 0:
        return toxic_risk, -clean_weights * scores
    return (
        toxic_risk + clean_risk,
        toxic_weights * (scores - 1) + clean_weights * scores,
    )


def minimise_risk(
    examples: DocumentTermMatrix,
    is_confirmed: np.ndarray,
    prior: float,
    num_terms: int,
    num_steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights by projected gradient descent, keeping term weights non-negative."""
    weights = np.zeros(num_terms)
    l1_penalty = _REGULARISATION_STRENGTH * prior / max(is_confirmed.sum(), 1)
    length_weights = np.array([np.log(prior / (1 - prior)), 0.0])
    optimiser = Adam([weights, length_weights], rate=0.1)
    for _ in range(num_steps if 0 < is_confirmed.sum() < len(is_confirmed) else 0):
        _, logit_grads = non_negative_risk(
            examples.logits(weights, length_weights), is_confirmed, prior
        )
        term_grads = np.bincount(
            examples.terms, logit_grads[examples.texts], len(weights)
        )
        optimiser.step(
            [
                term_grads + l1_penalty,
                np.sum(logit_grads * examples.length_features, axis=1),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, length_weights


def _count_terms(batches: Batches) -> Batches:
    """Yield the document frequency of each term within each slice of texts."""
    for texts in iter_text_slices(batches):
        terms, text_ids, _ = _extract_terms(texts)
        term_ids, keys = pd.factorize(terms)
        doc_freqs = np.bincount(sorted_distinct(term_ids << 32 | text_ids) >> 32)
        yield pa.record_batch({"term": keys, "n": doc_freqs})


def _log_likelihood_ratio(
    successes: np.ndarray, trials: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio for the success rate exceeding twice the base rate."""
    null_rate = min(2 * base_rate, (1 + base_rate) / 2)
    rate = np.clip(successes / np.maximum(trials, 1), null_rate, 1 - 1e-9)
    failures = np.maximum(trials - successes, 0)
    return successes * np.log(rate / null_rate) + failures * np.log(
        (1 - rate) / (1 - null_rate)
    )


def _select_vocabulary(toxic: DataFrame, unlabelled: DataFrame) -> Vocabulary:
    """Select terms found in multiple toxic texts at a rate well above that in unlabelled texts.

    Both inputs must be deduplicated by text for the rates to be comparable.
    """
    counts = (
        toxic.mapInArrow(_count_terms, "term long, n long").groupBy("term").sum("n")
    )
    toxic_freqs = counts.toDF("term", "n").where("n > 1").toArrow().sort_by("term")
    candidates = Vocabulary(toxic_freqs["term"].to_numpy())

    def count_documents(totals: np.ndarray, batches: Batches) -> None:
        for texts in iter_text_slices(batches):
            np.add.at(totals, candidates.presence(texts).terms, 1)
            totals[-1] += len(texts)

    totals = aggregate_to_array(unlabelled, count_documents, (len(toxic_freqs) + 1,))
    base_rate = min((toxic.count() + 1) / (totals[-1] + 2), 0.99)
    llr_scores = _log_likelihood_ratio(
        toxic_freqs["n"].to_numpy(), totals[:-1], base_rate
    )
    return Vocabulary(candidates.keys[llr_scores >= _MIN_LOG_LIKELIHOOD_RATIO])


def _with_digests(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``digest`` to group duplicates without shuffling text."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))


def _sample_by_digest(
    texts: DataFrame, candidates: DataFrame, max_digests: int
) -> DataFrame:
    """Sample up to ``max_digests`` digests from ``candidates`` and return all matching texts.

    Duplicates don't increase a text's sampling probability.
    """
    sampled = bounded_sample(
        candidates.select("digest").distinct(), max_digests, "digest"
    )
    return texts.join(
        broadcast_if_small(sampled, max_digests), "digest", "left_semi"
    ).drop("doc_id")


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    most_confirmed: int = 20_000,
    most_unlabelled: int = 80_000,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as positive and all ``docs`` as unlabelled.

    Exact duplicates count once throughout, and a text is confirmed if any duplicate is. ``prior``
    is the toxic fraction of the distinct texts in ``docs``. Candidate terms come from at most
    ``most_confirmed`` confirmed texts and are counted across all texts. The weights are fitted on
    those confirmed texts and at most ``most_unlabelled`` unlabelled texts.

    The vocabulary size has no explicit limit: it includes every term that occurs in two or more of
    the confirmed texts and is significantly more frequent there than in the full corpus.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1")
    texts = _with_digests(docs)
    digests = materialize(texts.drop("text"))
    confirmed_digests = digests.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    toxic = materialize(
        _sample_by_digest(texts, confirmed_digests, most_confirmed).distinct()
    )
    vocabulary = _select_vocabulary(toxic, docs.select("text").distinct())

    unlabelled = _sample_by_digest(texts, digests, most_unlabelled)
    training_df = toxic.selectExpr("text", "digest", "true AS confirmed").union(
        unlabelled.selectExpr("text", "digest", "false")
    )
    features_df = annotate(
        training_df, "terms array<int>, words long", vocabulary.describe
    ).drop("text")
    sort_keys = [("digest", "ascending"), ("confirmed", "ascending")]
    features = features_df.distinct().toArrow().sort_by(sort_keys)
    terms = features["terms"].combine_chunks()
    examples = DocumentTermMatrix(
        pc.list_parent_indices(terms).to_numpy(),
        terms.flatten().to_numpy().astype(np.int64),
        features["words"].to_numpy(),
    )
    weights = minimise_risk(
        examples, features["confirmed"].to_numpy(), prior, len(vocabulary.keys)
    )
    return ToxicityModel(vocabulary, *weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, which ranges from 0 (clean) to 1 (toxic).

    The score depends only on the full text, so duplicates get the same score. Null text is treated
    as empty. A model trained without confirmed documents returns the prior for every text.
    """
    return annotate(docs, "score double", lambda texts: [model.probabilities(texts)])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxic labels in the 80% training split, then score all documents.

    Texts labelled "clean" contribute only their distinct count, used to estimate the prior.
    """
    docs = read_documents(spark, data_dir)
    labels = resolve_labels(docs, read_training_labels(spark, data_dir, "toxic"))
    by_digest = _with_digests(docs).join(labels, "doc_id").groupBy("digest")
    labelled = by_digest.agg(F.max("label").alias("label"))
    prior = labelled.agg(F.expr("(count_if(label = 1) + 1) / (count(*) + 10)")).first()[
        0
    ]
    model = fit_toxicity_model(
        docs.where(~held_out()), labels.where("label = 1"), prior
    )
    return build_prediction_report(score_toxicity(docs, model), TOXIC_THRESHOLD)
