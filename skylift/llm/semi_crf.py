"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is split into labelled segments. Entities are segments with a bounded number of tokens,
scored by span-level features; every other token is a segment labelled ``OUTSIDE_LABEL``. Outside
tokens and the transitions between them score zero, so long runs of them add no cost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from skylift.llm.arrays import concat_ranges
from skylift.llm.learning import Adam, mini_batches

OUTSIDE_LABEL = 0
FEATURE_BITS = 18

_SCORE_LIMIT = 25.0

Entity = tuple[int, int, int]
ScoredEntity = tuple[int, int, int, float]


@dataclass(frozen=True)
class Segments:
    """Candidate entities sorted by start: token ranges, each with a row of feature indices."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Segments:
        return Segments(self.starts[rows], self.lengths[rows], self.features[rows])


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights[feature, label - 1]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment under each entity label."""
        return sum(self.weights.take(column, axis=0) for column in segments.features.T)

    def promising(self, segments: Segments) -> list[ScoredEntity]:
        """Return (start, end, label, score) for entities that can outscore ``OUTSIDE_LABEL``.

        Entities that can't in any context are pruned, as no optimal segmentation contains them.
        """
        max_entry_gain = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions - self.transitions[:1]).max(axis=1)
        scores = self.scores(segments)
        rows, kinds = np.nonzero(scores + (max_entry_gain + max_exit_gain)[1:] > 0)
        starts = segments.starts[rows]
        columns = (
            starts,
            starts + segments.lengths[rows],
            kinds + 1,
            scores[rows, kinds],
        )
        return list(zip(*(column.tolist() for column in columns)))

    def best_segmentation(self, entities: Iterable[ScoredEntity]) -> list[Entity]:
        """Decode boundaries and labels jointly with Viterbi. Entities must be sorted by start.

        A path is a linked list of entities. ``best_outside`` is the best path whose last entity
        ended before the current token, and ``active_paths`` is a heap of those still in progress.
        """
        transitions, best_outside, active_paths = (
            self.transitions.tolist(),
            (0.0, None),
            [],
        )

        def advance(position: float) -> tuple[float, tuple | None]:
            best = best_outside
            while active_paths and active_paths[0][0] < position:
                _, _, score, label, path = heapq.heappop(active_paths)
                if score + transitions[label][OUTSIDE_LABEL] > best[0]:
                    best = score + transitions[label][OUTSIDE_LABEL], path
            return best

        for index, (start, end, label, entity_score) in enumerate(entities):
            best_outside = advance(start)
            best_score = best_outside[0] + transitions[OUTSIDE_LABEL][label]
            best_path = best_outside[1]
            for prev_end, _, score, prev_label, path in active_paths:
                if (
                    prev_end == start
                    and score + transitions[prev_label][label] > best_score
                ):
                    best_score = score + transitions[prev_label][label]
                    best_path = path
            extended_path = (start, end, label), best_path
            heapq.heappush(
                active_paths,
                (end, index, best_score + entity_score, label, extended_path),
            )

        decoded, path = [], advance(np.inf)[1]
        while path:
            entity, path = path
            decoded.append(entity)
        return decoded[::-1]

    def expectations(
        self, text_ids: np.ndarray, segments: Segments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's marginal per entity label, and the expected transition counts.

        ``text_ids`` gives the index of the short text containing each segment. Texts are padded to
        the same length with outside tokens, so forward-backward runs over them as one batch.
        """
        num_texts = text_ids.max() + 1
        num_labels = len(self.transitions)
        max_length = segments.lengths.max()
        seq_length = (segments.starts + segments.lengths).max() + 1
        potentials = np.exp(
            np.minimum(self.scores(segments), _SCORE_LIMIT), dtype=np.float64
        )
        factors = np.zeros((seq_length, max_length, num_texts, num_labels))
        transition_factors = np.exp(self.transitions)
        factors[:, 0, :, OUTSIDE_LABEL] = 1
        factors[segments.starts, segments.lengths - 1, text_ids, 1:] = potentials

        forward, backward = np.zeros(
            (2, seq_length + max_length, num_texts, num_labels)
        )
        incoming, outgoing = np.zeros((2, seq_length, num_texts, num_labels))
        forward[0, :, OUTSIDE_LABEL] = backward[seq_length, :, OUTSIDE_LABEL] = 1
        for pos in range(seq_length):
            incoming[pos] = forward[pos] @ transition_factors
            forward[pos + 1 : pos + 1 + max_length] += incoming[pos] * factors[pos]
        backward[seq_length] /= forward[seq_length, :, OUTSIDE_LABEL, None]
        for pos in reversed(range(seq_length)):
            outgoing[pos] = (
                factors[pos] * backward[pos + 1 : pos + 1 + max_length]
            ).sum(axis=0)
            backward[pos] = outgoing[pos] @ transition_factors.T

        ends = segments.starts + segments.lengths
        marginals = (
            incoming[segments.starts, text_ids, 1:]
            * potentials
            * backward[ends, text_ids, 1:]
        )
        pairwise_sums = forward[:seq_length].reshape(
            -1, num_labels
        ).T @ outgoing.reshape(-1, num_labels)
        return marginals, transition_factors * pairwise_sums


def _count_transitions(
    text_ids: np.ndarray, gold: Segments, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Count the label transitions into and out of the gold entities."""
    is_adjacent = (text_ids[1:] == text_ids[:-1]) & (
        gold.starts[1:] == (gold.starts + gold.lengths)[:-1]
    )
    prev_labels = np.zeros_like(labels)
    has_adjacent_next = np.zeros(len(labels), bool)
    prev_labels[1:], has_adjacent_next[:-1] = labels[:-1] * is_adjacent, is_adjacent
    counts = np.zeros((num_labels, num_labels))
    np.add.at(counts, (prev_labels, labels), 1)
    np.add.at(counts, (labels[~has_adjacent_next], OUTSIDE_LABEL), 1)
    return counts


def fit_semi_crf(
    segments: Segments,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_kinds: int,
    steps: int = 300,
) -> SemiCrf:
    """Maximise the conditional likelihood of the gold segmentations of short texts.

    Text ``i`` has segments ``offsets[i]`` to ``offsets[i + 1]`` and must have at least one.
    ``labels`` gives each segment's gold entity label, if any. Weights are initialised slightly
    negative, so a span with only unseen features is labelled as outside.
    """
    seen_features, feature_indices = np.unique(segments.features, return_inverse=True)
    segments = Segments(segments.starts, segments.lengths, feature_indices)
    weights = np.full((1 << FEATURE_BITS, num_kinds), -0.5, np.float32)
    model = SemiCrf(weights[seen_features], np.zeros((num_kinds + 1, num_kinds + 1)))
    optimiser = Adam([model.weights, model.transitions], rate=0.1)
    rng = np.random.default_rng(0)
    for batch_ids in mini_batches(len(offsets) - 1, size=32, steps=steps, random=rng):
        sizes = offsets[batch_ids + 1] - offsets[batch_ids]
        rows = concat_ranges(offsets[batch_ids], sizes)
        text_ids = np.repeat(np.arange(len(batch_ids)), sizes)
        batch = segments[rows]
        gold = np.flatnonzero(labels[rows])
        score_grad, transition_grad = model.expectations(text_ids, batch)
        score_grad[gold, labels[rows[gold]] - 1] -= 1
        transition_grad -= _count_transitions(
            text_ids[gold], batch[gold], labels[rows[gold]], num_kinds + 1
        )
        transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        error_rows, kinds = np.nonzero(np.abs(score_grad) > 1e-4)
        weight_grad = np.zeros_like(model.weights)
        np.add.at(
            weight_grad,
            (batch.features[error_rows], kinds[:, None]),
            score_grad[error_rows, kinds, None],
        )
        optimiser.step([weight_grad, transition_grad + 0.1 * model.transitions])
    weights[seen_features] = model.weights
    return SemiCrf(weights, model.transitions)
