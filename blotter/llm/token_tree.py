"""Hierarchical softmax over the tokens within each class (Morin and Bengio, 2005).

The tokens of a class are the leaves of a complete binary tree with heap indexing. At each internal node, the logit of
the right branch is the log ratio of the subtree counts plus the dot product of the node's vector with a slice of the
hidden state. This gives every token a context-dependent probability, and the probabilities in a class sum to one.
"""

from copy import copy
from dataclasses import dataclass

import numpy as np

from blotter.llm.workers import lengths_to_offsets

# Cap logits to avoid float32 overflow.
_MAX_LOGIT = np.float32(80)


@dataclass(frozen=True)
class TokenTree:
    """The leaf heap index and class node offset of each token, and the prior log-odds of each node."""

    leaves: np.ndarray
    origins: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, classes: np.ndarray, weights: np.ndarray) -> "TokenTree":
        leaves, class_offsets = np.zeros((2, len(classes)), np.int32)
        log_odds = np.zeros(len(classes), np.float32)
        offset = 0
        for tokens in np.split(
            np.lexsort((-weights, classes)), np.cumsum(np.bincount(classes))
        ):
            size = len(tokens)
            leaves[tokens], class_offsets[tokens] = np.arange(size, 2 * size), offset
            subtree_weights = np.concatenate([np.zeros(size), weights[tokens]])
            for level in reversed(range(size.bit_length())):
                nodes = np.arange(2**level, min(2 ** (level + 1), size))
                subtree_weights[nodes] = (
                    subtree_weights[2 * nodes] + subtree_weights[2 * nodes + 1]
                )
                log_odds[offset + nodes] = np.log(
                    subtree_weights[2 * nodes + 1] / subtree_weights[2 * nodes]
                )
            offset += size
        return cls(leaves, class_offsets, log_odds)


class Decisions:
    """Tree paths for a sequence of tokens. Nodes share rows of ``vectors`` if there are more nodes than rows."""

    def __init__(
        self,
        tree: TokenTree,
        vectors: np.ndarray,
        tokens: np.ndarray,
        is_token: np.ndarray,
    ):
        leaves = np.where(is_token, tree.leaves.take(tokens), 1)
        depths = np.frexp(leaves)[1] - 1
        self._offsets = lengths_to_offsets(depths).astype(np.int32)
        self._owners = np.repeat(np.arange(len(tokens)), depths)
        steps = np.arange(self._offsets[-1], dtype=np.int32) - self._offsets.take(
            self._owners
        )
        children = leaves.take(self._owners) >> steps
        nodes = tree.origins.take(tokens).take(self._owners) + (children >> 1)
        self._signs = (2 * (children & 1) - 1).astype(np.float32)
        self._log_odds = tree.log_odds.take(nodes)
        self._vectors = vectors
        self._rows = (nodes - nodes // len(vectors) * len(vectors)).astype(np.intp)

    def part(self, start: int, stop: int) -> "Decisions":
        """Return the paths for a slice of the tokens. Building paths for many batches at once is cheaper."""
        subset = copy(self)
        offsets = self._offsets[start : stop + 1]
        path_slice = slice(offsets[0], offsets[-1])
        subset._offsets, subset._owners = (
            offsets - offsets[0],
            self._owners[path_slice] - start,
        )
        subset._signs, subset._log_odds, subset._rows = (
            self._signs[path_slice],
            self._log_odds[path_slice],
            self._rows[path_slice],
        )
        return subset

    def _forward(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node vector and right-branch logit for each decision."""
        contexts = np.ascontiguousarray(hidden[: self._vectors.shape[1]].T).take(
            self._owners, axis=0
        )
        vectors = self._vectors.take(self._rows, axis=0)
        return vectors, sum((contexts * vectors).T, self._log_odds)

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Return each token's log-probability within its class. ``hidden`` has one column per token."""
        odds_against = np.exp(
            np.minimum(-self._signs * self._forward(hidden)[1], _MAX_LOGIT)
        )
        return -np.bincount(self._owners, np.log(1 + odds_against), hidden.shape[1])

    def learn(self, hidden: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Apply a gradient descent step to the node vectors, using per-token learning rates.

        Returns the gradient with respect to the hidden units used.
        """
        vectors, logits = self._forward(hidden)
        errors = (
            ((np.tanh(logits * 0.5) - self._signs) * 0.5)
            .repeat(vectors.shape[1])
            .reshape(vectors.shape)
        )
        updates = np.ascontiguousarray((hidden[: vectors.shape[1]] * -rates).T).take(
            self._owners, axis=0
        )
        hidden_grad = np.zeros((hidden.shape[1], vectors.shape[1]), hidden.dtype)
        _scatter_add(
            hidden_grad, self._owners, np.multiply(vectors, errors, out=vectors)
        )
        _scatter_add(
            self._vectors, self._rows, np.multiply(updates, errors, out=updates)
        )
        return hidden_grad.T


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to rows of ``table`` in place, accumulating over duplicate indices.

    NumPy is fast at this for a single column, so pairs of columns are viewed as one complex column.
    """
    if table.shape[1] % 2 == 0:
        table, values = (
            array.view(np.promote_types(array.dtype, np.complex64))
            for array in (table, values)
        )
    for column, updates in zip(table.T, values.T):
        np.add.at(column, row_indices, updates)
