"""A small character-level CNN that classifies a candidate secret using its surrounding context.

Characters are embedded and convolved. The activations are max-pooled over the left context, the
value and the right context, and mean-pooled over the value. One hidden layer maps the pooled
features to a logit. A long value is split into windows and scored by its maximum logit.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlight.llm.arrays import sigmoid
from cartlight.llm.secret_candidates import AFTER_CHARS, BEFORE_CHARS
from cartlight.llm.training import shuffled_epoch_indices

VALUE_CHARS = 56

_WINDOW_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_SYMBOLS = 128
_DIMENSIONS = 10
_WIDTH = 5
_FILTERS = 24
_HIDDEN = 16
_BATCH_SIZE = 64

# (left context, value, right context)
type Context = tuple[str, str, str]


class CharacterNetwork(NamedTuple):
    """Weights and biases of the character-level CNN, about 4,000 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "CharacterNetwork":
        """Initialize random weights, scaled by fan-in to preserve variance across layers."""
        normal = np.random.default_rng(seed).normal
        params = (
            normal(0, 0.3, (_SYMBOLS, _DIMENSIONS)),
            normal(0, (_DIMENSIONS * _WIDTH) ** -0.5, (_DIMENSIONS * _WIDTH, _FILTERS)),
            np.zeros(_FILTERS),
            normal(0, (4 * _FILTERS) ** -0.5, (4 * _FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            normal(0, _HIDDEN**-0.5, _HIDDEN),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, contexts: list[Context]) -> np.ndarray:
        """Return each value's maximum window logit. Memory use is independent of value length."""
        max_logits = np.full(len(contexts), -np.inf)
        for batch in batched(iter_context_windows(contexts), _BATCH_SIZE):
            context_indices, char_ids, value_lengths = map(np.array, zip(*batch))
            np.maximum.at(
                max_logits, context_indices, self.forward(char_ids, value_lengths)[0]
            )
        return max_logits

    def forward(
        self, char_ids: np.ndarray, value_lengths: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run the forward pass, returning window logits and the intermediates for `gradients`."""
        embedded = np.pad(
            self.embedding[char_ids], ((0, 0), (_WIDTH // 2, _WIDTH // 2), (0, 0))
        )
        patches = sliding_window_view(embedded, (_WIDTH, _DIMENSIONS), axis=(1, 2))
        patches = patches.reshape(char_ids.size, -1)
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0).reshape(
            *char_ids.shape, -1
        )

        positions = np.arange(_WINDOW_CHARS) - BEFORE_CHARS
        segment_ids = (positions >= 0).astype(int) + (
            positions >= value_lengths[:, None]
        )
        masks = [(segment_ids == segment)[..., None] for segment in range(3)]
        max_indices = np.stack(
            [np.where(mask, activations, -1).argmax(axis=1) for mask in masks], axis=1
        )
        mean_weights = (masks[1] / value_lengths[:, None, None]).astype(
            activations.dtype
        )
        max_pooled = np.take_along_axis(activations, max_indices, axis=1).reshape(
            len(char_ids), -1
        )
        pooled = np.hstack([max_pooled, (activations * mean_weights).sum(axis=1)])
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return hidden @ self.output, (
            patches,
            activations,
            max_indices,
            mean_weights,
            pooled,
            hidden,
        )

    def gradients(
        self, char_ids: np.ndarray, value_lengths: np.ndarray, labels: np.ndarray
    ) -> "CharacterNetwork":
        """Compute the gradients of the mean log loss by backpropagation."""
        logits, (patches, activations, max_indices, mean_weights, pooled, hidden) = (
            self.forward(char_ids, value_lengths)
        )
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ self.hidden.T).reshape(len(char_ids), 4, _FILTERS)
        grad_max = np.zeros_like(activations)
        np.put_along_axis(grad_max, max_indices, grad_pooled[:, :3], axis=1)
        grad_conv = (
            (grad_max + mean_weights * grad_pooled[:, 3:]) * (activations > 0)
        ).reshape(-1, _FILTERS)

        grad_patches = (grad_conv @ self.filters.T).reshape(
            *char_ids.shape, _WIDTH, _DIMENSIONS
        )
        grad_embedded = np.zeros(
            (len(char_ids), _WINDOW_CHARS + _WIDTH - 1, _DIMENSIONS), logits.dtype
        )
        for offset in range(_WIDTH):
            grad_embedded[:, offset : offset + _WINDOW_CHARS] += grad_patches[
                :, :, offset
            ]
        grads_by_dim = (
            grad_embedded[:, _WIDTH // 2 : -(_WIDTH // 2)].reshape(-1, _DIMENSIONS).T
        )
        return CharacterNetwork(
            np.column_stack(
                [np.bincount(char_ids.ravel(), grad, _SYMBOLS) for grad in grads_by_dim]
            ),
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
        )


def fit_network(
    contexts: list[Context],
    labels: np.ndarray,
    epochs: int,
    seed: int,
    learning_rate: float = 0.02,
) -> CharacterNetwork:
    """Train the network with Adam, decaying the learning rate linearly to zero."""
    network = CharacterNetwork.untrained(seed)
    context_indices, char_ids, value_lengths = map(
        np.array, zip(*iter_context_windows(contexts))
    )
    order = shuffled_epoch_indices(len(context_indices), epochs, seed)
    batches = np.array_split(order, math.ceil(len(order) / _BATCH_SIZE))
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step, batch in enumerate(batches, start=1):
        gradients = network.gradients(
            char_ids[batch], value_lengths[batch], labels[context_indices[batch]]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def iter_context_windows(
    contexts: Iterable[Context],
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Split each value into even chunks, yielding (context index, window char ids, chunk length)."""
    for index, (before, value, after) in enumerate(contexts):
        prefix = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        suffix = after[:AFTER_CHARS]
        num_chunks = math.ceil(len(value) / VALUE_CHARS)
        for i in range(num_chunks):
            chunk = value[
                len(value) * i // num_chunks : len(value) * (i + 1) // num_chunks
            ]
            encoded = f"{prefix}{chunk}{suffix}".ljust(_WINDOW_CHARS, "\0").encode(
                "utf-32-le"
            )
            yield index, np.minimum(
                np.frombuffer(encoded, np.int32), _SYMBOLS - 1
            ), len(chunk)
