"""Score document quality with random-indexing word vectors and a two-layer network.

Random indexing (Kanerva et al., 2000) gives every word a sparse random signature. A word's vector
is the sum of its neighbours' signatures over the whole corpus, so words in similar contexts get
similar vectors in one unsupervised pass. Document features are computed by pooling word vectors,
and a small network is trained on labelled documents to predict quality from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skylift.llm.corpus import (
    resolve_labels,
    read_documents,
    read_training_labels,
    sample_texts,
    build_prediction_report,
)
from skylift.llm.learning import Adam, fit_temperature, mini_batches, sigmoid
from skylift.llm.tasks import Batches, aggregate_to_array, annotate, iter_text_slices
from skylift.llm.texts import TextBuffer, build_byte_classes

KEEP_THRESHOLD = 0.3

# Runs of punctuation count as words, and case is preserved: both are strong quality signals.
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_POOLING_BATCH_SIZE = 4096
_CALIBRATION_STRIDE = 5


def _hash_words(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(values)
    words = texts.words(_TOKEN_BYTE_CLASSES)
    return (texts.hashes(words) >> 1).view(np.int64), words.offsets


@dataclass(frozen=True)
class WordVectors:
    """One vector per word hash bucket: unit length, or zero if no word in the bucket was seen."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all word vectors of each text into one feature vector.

        The features are the per-dimension mean and standard deviation, the norm of the mean, the
        mean cosine similarity between adjacent words, and the log word count.
        """
        hashes, offsets = _hash_words(texts)
        buckets = hashes & (len(self.table) - 1)
        sums, sum_squares = np.zeros((2, len(texts), self.table.shape[1]))
        cosine_sums = np.zeros((len(texts), 1))
        ones = np.ones(_POOLING_BATCH_SIZE, np.float32)
        for row, (text_start, text_end) in enumerate(
            zip(offsets.tolist(), offsets[1:].tolist())
        ):
            for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
                vectors = self.table.take(
                    buckets[start : min(start + _POOLING_BATCH_SIZE + 1, text_end)], 0
                )
                cosine_sums[row] += np.vdot(vectors[1:], vectors[:-1])
                vectors = vectors[:_POOLING_BATCH_SIZE]
                sums[row] += ones[: len(vectors)] @ vectors
                sum_squares[row] += ones[: len(vectors)] @ (vectors * vectors)
        counts = np.maximum(np.diff(offsets), 1)[:, None]
        means = sums / counts
        stds = np.sqrt(np.maximum(sum_squares / counts - means * means, 0))
        norms = np.linalg.norm(means, axis=1, keepdims=True)
        return np.hstack([means, stds, norms, cosine_sums / counts, np.log(counts)])


def fit_word_vectors(
    docs: DataFrame, *, bucket_bits: int = 15, dim_bits: int = 5
) -> WordVectors:
    """Fit word vectors by summing the signatures of each word's two neighbours over all documents.

    Words are hashed into ``2 ** bucket_bits`` vectors of ``2 ** dim_bits`` dimensions, so the
    model size is fixed. A signature has one +1 and one -1, at indices derived from the word's
    hash. The indices differ depending on whether the word is the left or the right neighbour.
    """
    num_buckets, dim = 1 << bucket_bits, 1 << dim_bits

    def accumulate_contexts(table: np.ndarray, batches: Batches) -> None:
        for texts in iter_text_slices(batches):
            hashes, offsets = _hash_words(texts)
            has_previous = np.ones(len(hashes) + 1, bool)
            has_previous[offsets] = False
            right_idx = np.flatnonzero(has_previous)
            left = hashes[right_idx - 1]
            right = hashes[right_idx]
            for word_hashes, signatures in ((left, right >> 24), (right, left >> 44)):
                row_offsets = (word_hashes & (num_buckets - 1)) << dim_bits
                np.add.at(table, row_offsets + (signatures & (dim - 1)), 1)
                np.add.at(
                    table, row_offsets + ((signatures >> dim_bits) & (dim - 1)), -1
                )

    sums = aggregate_to_array(
        docs.select("text"), accumulate_contexts, (num_buckets * dim,)
    )
    sums = sums.reshape(num_buckets, dim).astype(np.float64)
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return WordVectors((sums / norms).astype(np.float32))


class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, hidden_dim: int = 32
    ) -> None:
        """Fit with cross-entropy loss. If a class is missing, predict the smoothed base rate."""
        rng = np.random.default_rng(0)
        input_dim = features.shape[1]
        num_positives = int(labels.sum())
        self.centre = np.zeros(input_dim)
        self.scale = np.ones(input_dim)
        self.first = rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim))
        self.first_bias = np.zeros(hidden_dim)
        self.second = np.zeros(hidden_dim)
        self.second_bias = np.log(
            [(num_positives + 1) / (len(labels) - num_positives + 1)]
        )
        if 0 < num_positives < len(labels):
            self.centre = features.mean(axis=0)
            self.scale = features.std(axis=0) + 1e-3
            self._train((features - self.centre) / self.scale, labels, rng)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.first + self.first_bias, 0)
        return hidden, hidden @ self.second + self.second_bias

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        optimiser = Adam(
            [self.first, self.first_bias, self.second, self.second_bias], rate=0.005
        )
        weight_decay = 1 / max(len(labels), 100)
        for rows in mini_batches(len(labels), size=96, steps=2500, random=rng):
            batch = inputs[rows]
            hidden, logits = self._forward(batch)
            logit_grads = (sigmoid(logits) - labels[rows]) / len(rows)
            hidden_grads = np.outer(logit_grads, self.second) * (hidden > 0)
            optimiser.step(
                [
                    batch.T @ hidden_grads + weight_decay * self.first,
                    hidden_grads.sum(axis=0),
                    logit_grads @ hidden + weight_decay * self.second,
                    logit_grads.sum(keepdims=True),
                ]
            )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.centre) / self.scale)[1]


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the classifier trained on them, and its calibration temperature."""

    vectors: WordVectors
    network: TwoLayerNetwork
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = self.vectors.pool(texts)
        has_words = np.diff(TextBuffer.of(texts).words(_TOKEN_BYTE_CLASSES).offsets) > 0
        return (
            sigmoid(self.network.logits(features) / self.temperature).round(9)
            * has_words
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 40_000
) -> QualityModel:
    """Fit word vectors on all of ``docs``, and the network on the labelled ones.

    ``labels`` has ``doc_id`` and ``label``: 1 for good and 0 for bad. At most ``max_examples``
    labelled documents are used, and a fifth of them are held out for temperature scaling.
    """
    vectors = fit_word_vectors(docs)
    sample = sample_texts(docs, resolve_labels(docs, labels), max_examples)
    pooled = annotate(
        sample, "features array<float>", lambda texts: [vectors.pool(texts).tolist()]
    )
    examples = (
        pooled.selectExpr("xxhash64(text) AS draw", "label", "features")
        .distinct()
        .toArrow()
    )
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, vectors.pooled_width).astype(np.float64)
    targets = examples["label"].to_numpy()
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_STRIDE == 0
    network = TwoLayerNetwork(features[~is_holdout], targets[~is_holdout])
    temperature = fit_temperature(
        network.logits(features[is_holdout]), targets[is_holdout]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that a document is of good quality.

    The score depends only on the full text, so duplicates get the same score. A text that is null
    or has no words scores 0. A model trained without labels scores every other text 0.5.
    """
    return annotate(docs, "score double", lambda texts: [model.probabilities(texts)])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on four fifths of the labels, and score all documents."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return build_prediction_report(score_quality(docs, model), KEEP_THRESHOLD)
