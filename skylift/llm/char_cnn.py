"""A character-level CNN, implemented in NumPy, that classifies a string given its context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skylift.llm.learning import Adam, mini_batches, sigmoid
from skylift.llm.texts import build_byte_classes

BEFORE, PIECE, AFTER = 24, 40, 8

_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 32
_PADDING = _KERNEL // 2
_INPUT_LENGTH = BEFORE + PIECE + AFTER
_VALUE_SLICE = slice(BEFORE, BEFORE + PIECE)
_POOLING_REGIONS = (
    slice(0, BEFORE),
    _VALUE_SLICE,
    slice(BEFORE + PIECE, _INPUT_LENGTH),
)
_INFERENCE_BATCH_SIZE = 512
_CHARACTER_CLASSES = build_byte_classes(
    rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[\s\0]"
)


class Candidate(NamedTuple):
    """A string to classify, with its left and right context."""

    before: bytes
    value: bytes
    after: bytes


def _encode_candidates(
    candidates: Sequence[Candidate],
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width byte frames covering each value, and each frame's candidate index."""
    rows, candidate_ids = [], []
    for candidate_id, (before, value, after) in enumerate(candidates):
        left = before[-BEFORE:].rjust(_PADDING + BEFORE, b"\0")
        right = after[:AFTER].ljust(AFTER + _PADDING, b"\0")
        for end in range(PIECE, max(len(value), 1) + PIECE, PIECE):
            start = max(min(end, len(value)) - PIECE, 0)
            rows.append(left + value[start:end].ljust(PIECE, b"\0") + right)
            candidate_ids.append(candidate_id)
    frames = np.frombuffer(b"".join(rows), np.uint8).reshape(
        -1, _INPUT_LENGTH + 2 * _PADDING
    )
    return frames, np.array(candidate_ids, np.int64)


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    value_weights: np.ndarray
    pooled: np.ndarray


@dataclass(frozen=True)
class CharacterNetwork:
    """An embedding layer, one convolution with ReLU, pooling, and a linear output layer.

    Max pooling over the left context, the value and the right context detects cues such as a config
    key or a token prefix. Mean pooling over the value measures how random it looks.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Create a network with random weights.

        Characters in the same class start with similar embeddings, which helps the model generalize
        to rare characters.
        """
        classes = np.frombuffer(_CHARACTER_CLASSES, np.uint8)
        class_embeddings = rng.normal(0, 0.7, (classes.max() + 1, _EMBEDDING))[classes]
        fan_in = _KERNEL * _EMBEDDING
        parameters = (
            class_embeddings + rng.normal(0, 0.5, (256, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.zeros(_FILTERS),
            rng.normal(0, 0.05, (len(_POOLING_REGIONS) + 1) * _FILTERS),
            np.zeros(1),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    @classmethod
    def fit(
        cls, candidates: Sequence[Candidate], labels: np.ndarray, steps: int = 600
    ) -> CharacterNetwork:
        """Train with cross-entropy loss, sampling one frame per candidate in each mini-batch."""
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        frames, candidate_ids = _encode_candidates(candidates)
        offsets = np.searchsorted(candidate_ids, np.arange(len(candidates) + 1))
        optimizer = Adam(list(vars(network).values()), rate=0.02)
        for batch in mini_batches(len(candidates), size=48, steps=steps, random=rng):
            frame_ids = rng.integers(offsets[batch], offsets[batch + 1])
            optimizer.step(network.gradients(frames[frame_ids], labels[batch]))
            optimizer.rate *= 0.1 ** (1 / steps)
        return network

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return each candidate's logit, averaged over its frames."""
        frames, candidate_ids = _encode_candidates(candidates)
        frame_logits = np.empty(len(frames))
        for start in range(0, len(frames), _INFERENCE_BATCH_SIZE):
            rows = slice(start, start + _INFERENCE_BATCH_SIZE)
            frame_logits[rows] = (
                self._forward(frames[rows]).pooled @ self.output + self.output_bias
            )
        return np.bincount(candidate_ids, frame_logits) / np.bincount(candidate_ids)

    def _forward(self, frames: np.ndarray) -> _Activations:
        windows = np.lib.stride_tricks.sliding_window_view(frames, _KERNEL, axis=1)
        patches = self.embeddings.take(windows, axis=0).reshape(
            len(frames), _INPUT_LENGTH, -1
        )
        # A small matmul per frame avoids BLAS threads, which would compete with Spark for cores.
        responses = np.maximum(patches @ self.filters + self.filter_bias, 0)
        value_mask = (frames[:, _PADDING:][:, _VALUE_SLICE] != 0).astype(
            responses.dtype
        )
        weights = value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        mean = (weights[:, None] @ responses[:, _VALUE_SLICE])[:, 0]
        pooled = np.hstack(
            [*(responses[:, region].max(axis=1) for region in _POOLING_REGIONS), mean]
        )
        return _Activations(patches, responses, weights, pooled)

    def gradients(self, frames: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter, in field order."""
        patches, responses, weights, pooled = self._forward(frames)
        d_logits = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            frames
        )
        d_pooled = np.outer(d_logits, self.output).reshape(len(frames), -1, _FILTERS)

        d_responses = np.zeros_like(responses)
        d_responses[:, _VALUE_SLICE] = weights[:, :, None] * d_pooled[:, -1:]
        rows, columns = np.ogrid[: len(frames), :_FILTERS]
        for region_id, region in enumerate(_POOLING_REGIONS):
            max_positions = region.start + responses[:, region].argmax(axis=1)
            d_responses[rows, max_positions, columns] += d_pooled[:, region_id]
        d_responses *= responses > 0

        d_patches = (d_responses @ self.filters.T).reshape(
            len(frames), _INPUT_LENGTH, _KERNEL, -1
        )
        d_embedded = np.zeros((*frames.shape, _EMBEDDING), d_patches.dtype)
        for shift in range(_KERNEL):
            d_embedded[:, shift : shift + _INPUT_LENGTH] += d_patches[:, :, shift]
        grads_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
        return [
            np.column_stack(
                [np.bincount(frames.ravel(), grad, 256) for grad in grads_by_dim]
            ),
            (patches.swapaxes(1, 2) @ d_responses).sum(axis=0),
            d_responses.sum(axis=0).sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]
