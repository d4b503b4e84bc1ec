"""A small network that predicts the class of a masked token from its left and right context."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from blotter.llm.exponentials import scaled_exp2
from blotter.llm.workers import lengths_to_offsets

# Input id used to pad both ends of a document. It is never a prediction target.
PADDING_ID = 0

_RMSPROP_DECAY = 0.99

# An additional output head, called with the hidden activations (one column per token).
Further = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``radius`` tokens on each side are embedded, concatenated and fed to one tanh layer.

    The first ``node_width`` hidden units, together with ``nodes`` vectors, also predict the token within its class.
    """

    radius: int = 2
    inputs: int = 4096
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    nodes: int = 2**17
    node_width: int = 4

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views of the embeddings, hidden weights and bias, and output weights and bias."""
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        return [
            weights[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], self._shapes)
        ]

    def first_weights(self, class_log_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights with which the network predicts the class priors."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self.layers(weights)
        embeddings[:] = rng.normal(0, 0.2, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = class_log_priors
        return weights

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


def copy_with_native_dtype(weights: np.ndarray) -> np.ndarray:
    """Copy an array using NumPy's built-in dtype instance. ``add.at`` is many times slower with an unpickled dtype."""
    return weights.view(weights.dtype.type).copy()


@contextmanager
def unbuffered_rows() -> Iterator[None]:
    """Shrink the ufunc buffer so NumPy processes batch rows directly instead of copying several into one buffer."""
    with np.errstate():
        np.setbufsize(512)
        yield


class _RmsProp:
    """Sparse RMSProp that updates only the given rows. Other rows' mean squares decay lazily on their next update."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean_squares = np.zeros_like(weights)
        self._steps = 0
        self._last_steps = np.zeros(len(weights))

    def step(self, rows: np.ndarray | slice, gradient: np.ndarray, lr: float) -> None:
        self._steps += 1
        bias_correction = 1 - _RMSPROP_DECAY**self._steps
        decay = np.exp(
            (self._steps - self._last_steps[rows]) * math.log(_RMSPROP_DECAY)
        ).astype(gradient.dtype)
        mean_sq = (
            self._mean_squares[rows] * decay[:, None]
            + (1 - _RMSPROP_DECAY) * gradient * gradient
        )
        self._mean_squares[rows], self._last_steps[rows] = mean_sq, self._steps
        self._weights[rows] -= (
            lr
            * math.sqrt(bias_correction)
            * gradient
            / np.sqrt(mean_sq + 1e-6 * bias_correction)
        )


class WindowNetwork:
    """Predicts the ``classes`` of a token sequence from ``inputs`` that include ``radius`` extra tokens at each end."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = copy_with_native_dtype(weights)
        self._layers = shape.layers(self.weights)
        self._upper = slice(self._layers[0].size, None)
        self._steppers = _RmsProp(self._layers[0]), _RmsProp(
            self.weights[None, self._upper]
        )
        self._sides = [
            shift for shift in range(2 * shape.radius + 1) if shift != shape.radius
        ]
        self._tables: list[np.ndarray] | None = None

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts, hidden activations and unnormalised class probabilities, with one column per token."""
        embeddings, hidden_weights, hidden_bias = self._layers[:3]
        count = len(inputs) - 2 * self.shape.radius
        embedded = np.ascontiguousarray(embeddings.take(inputs, axis=0).T)
        contexts = np.concatenate(
            [embedded[:, shift : shift + count] for shift in self._sides]
        )
        hidden = hidden_weights @ contexts
        hidden += hidden_bias
        np.tanh(hidden, out=hidden)
        return contexts, hidden, self._odds(hidden)

    def _odds(self, hidden: np.ndarray) -> np.ndarray:
        weights, bias = (layer / math.log(2) for layer in self._layers[3:])
        exponents = weights @ hidden
        exponents += bias
        return scaled_exp2(exponents)

    def _looked_up_hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Compute hidden activations from per-position lookup tables, which are cached until the next weight update."""
        if self._tables is None:
            embeddings, hidden_weights, hidden_bias = self._layers[:3]
            self._tables = [
                embeddings @ block.T
                for block in np.hsplit(hidden_weights, len(self._sides))
            ]
            self._tables[0] += hidden_bias.T
        count = len(inputs) - 2 * self.shape.radius
        parts = (
            table.take(inputs[shift : shift + count], axis=0)
            for table, shift in zip(self._tables, self._sides)
        )
        hidden = reduce(iadd, parts)
        return np.tanh(hidden, out=hidden).T

    def log_probabilities(
        self, inputs: np.ndarray, classes: np.ndarray, aux_head: Further | None = None
    ) -> np.ndarray:
        """Return each token's class log-probability given only its context, plus the output of ``aux_head`` if set."""
        hidden = self._looked_up_hidden(inputs)
        scores = self._odds(hidden)
        probs = scores[classes, np.arange(len(classes))] / scores.sum(axis=0).astype(
            float
        )
        return np.log(probs) + (aux_head(hidden) if aux_head else 0)

    def _slopes(
        self, inputs: np.ndarray, classes: np.ndarray, aux_head: Further | None
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate and return the distinct input ids, their embedding gradients, and the dense-layer gradients."""
        _, hidden_weights, _, output_weights, _ = self._layers
        count = len(classes)
        width = self.shape.embedding
        ones = np.ones(len(classes), self.weights.dtype)
        is_token = inputs[self.shape.radius : -self.shape.radius] != PADDING_ID

        contexts, hidden, errors = self._forward(inputs)
        errors *= is_token / errors.sum(axis=0)
        errors[classes, np.arange(count)] -= is_token
        output_grads = errors @ hidden.T, errors @ ones

        errors = output_weights.T @ errors
        if aux_head:
            aux_grads = aux_head(hidden)
            errors[: len(aux_grads)] += aux_grads
        hidden *= hidden
        errors *= np.subtract(1, hidden, out=hidden)
        hidden_grads = errors @ contexts.T, errors @ ones

        position_grads = np.zeros((width, len(inputs)), errors.dtype)
        context_grads = np.matmul(hidden_weights.T, errors, out=contexts)
        for shift, block in zip(self._sides, context_grads.reshape(-1, width, count)):
            position_grads[:, shift : shift + count] += block
        rows = np.bincount(inputs).astype(bool).nonzero()[0]
        row_offsets = np.empty(self.shape.inputs, np.intp)
        row_offsets[rows] = np.arange(0, len(rows) * width, width)
        embedding_grads = np.zeros((len(rows), width), errors.dtype)
        flat_indices = row_offsets.take(inputs) + np.arange(width)[:, None]
        np.add.at(embedding_grads.ravel(), flat_indices.ravel(), position_grads.ravel())
        return (
            rows,
            embedding_grads,
            np.concatenate([*hidden_grads, *output_grads], axis=None),
        )

    def gradient(
        self, inputs: np.ndarray, classes: np.ndarray, aux_head: Further | None = None
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over all non-padding tokens.

        ``aux_head`` returns the gradient of an additional loss with respect to the leading hidden activations.
        """
        gradient = np.zeros_like(self.weights)
        rows, embedding_grads, gradient[self._upper] = self._slopes(
            inputs, classes, aux_head
        )
        self.shape.layers(gradient)[0][rows] = embedding_grads
        return gradient

    def learn(
        self,
        inputs: np.ndarray,
        classes: np.ndarray,
        lr: float,
        aux_head: Further | None = None,
    ) -> None:
        """Take one RMSProp step."""
        rows, embedding_grads, dense_grads = self._slopes(inputs, classes, aux_head)
        self._steppers[0].step(rows, embedding_grads, lr)
        self._steppers[1].step(slice(None), dense_grads, lr)
        self._tables = None
