"""Weighted word-level de Bruijn graphs for counting n-grams.

Text is split into *segments* at punctuation and line breaks. Each *edge* is an n-gram of ``order`` words, weighted
by its frequency. It connects its prefix *node* (all words but the last) to its suffix node (all but the first).
The count of a shorter n-gram is its total outgoing weight plus the number of segments that end with it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from blotter.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    hash_texts,
    lengths_to_offsets,
)

# Segment delimiters and word delimiters, respectively.
_STOPS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
PIECE_END, _WORD_END = b"\n", b" "
_DELIMITER_TRANSLATION = bytes.maketrans(
    _STOPS + _BLANKS, PIECE_END * len(_STOPS) + _WORD_END * len(_BLANKS)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: bytes) -> bytes:
    """Lowercase ASCII letters in UTF-8 text, end each segment with a line feed, and separate words with spaces."""
    return text.lower().translate(_DELIMITER_TRANSLATION) + PIECE_END


def _remaining_word_counts(lengths: np.ndarray) -> np.ndarray:
    """For each word of the concatenated sequences, count the words remaining in its sequence, including itself."""
    return np.repeat(np.cumsum(lengths, dtype=np.int32), lengths) - np.arange(
        lengths.sum(), dtype=np.int32
    )


def _encode_words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Dictionary-encode normalised text and return the vocabulary, word codes and word count per segment."""
    data = np.frombuffer(text.replace(PIECE_END, _WORD_END), np.uint8)
    bounds = np.flatnonzero(np.diff(data == ord(_WORD_END), prepend=True))
    starts = bounds[::2]
    segment_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(PIECE_END))
    sizes = np.diff(np.searchsorted(starts, segment_ends), prepend=0)
    bounds[1::2] += 1
    encoded = (
        build_binary_array(data, bounds)
        .take(np.arange(0, len(bounds), 2))
        .dictionary_encode()
    )
    return (
        _WORD_END + flatten_binary_array(encoded.dictionary)[0].tobytes(),
        encoded.indices.to_numpy() + 1,
        sizes[sizes > 0],
    )


def _assign_ngram_ids(
    codes: np.ndarray, remaining: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and edge ids at each word, numbered by first occurrence. N-grams stop at segment ends."""
    prefix_ids = codes
    ngram_ids = codes
    vocab_size = int(codes.max()) + 1
    for step in range(1, order):
        extended = ngram_ids.astype(np.int64) * vocab_size + np.roll(codes, -step) * (
            remaining > step
        )
        prefix_ids = ngram_ids
        ngram_ids = pa.array(extended).dictionary_encode().indices.to_numpy()
    return prefix_ids, ngram_ids


@dataclass(frozen=True)
class Graph:
    """A de Bruijn graph with compacted unary paths, storing about one word per edge instead of ``order``.

    ``vocabulary``  distinct words, each followed by a space. The first is empty and pads n-grams shorter than an edge.
    ``codes``       concatenated word codes of all paths
    ``lengths``     word count of each path. A segment shorter than an edge forms its own path.
    ``weights``     weight shared by all edges of each path
    ``endings``     number of segments that terminate at the end of each path
    """

    order: int
    vocabulary: bytes
    codes: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(cls, text: bytes, order: int) -> "Graph":
        """Build a graph from normalised text containing at least one word.

        A node is unary if it has one incoming and one outgoing edge, and no segment starts or ends there. Those two
        edges always occur together, so every occurrence of a unary path's first edge is followed by the rest of it.
        """
        vocabulary, codes, sizes = _encode_words(text)
        remaining = _remaining_word_counts(sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        has_edge = sizes >= order
        nodes, ngrams = _assign_ngram_ids(codes, remaining, order)
        edges = np.flatnonzero(
            (np.diff(np.maximum.accumulate(ngrams), prepend=-1) > 0)
            & (remaining >= order)
        )
        last_edges = (starts + sizes - order)[has_edge]

        def count_ids(ids: np.ndarray) -> np.ndarray:
            return np.bincount(ids, minlength=len(codes) + 1)

        is_unary = (count_ids(nodes[edges]) == 1) & (count_ids(nodes[edges + 1]) == 1)
        is_unary[nodes[starts[has_edge]]] = is_unary[nodes[last_edges + 1]] = False
        first_edge_indices = np.flatnonzero(~is_unary[nodes[edges]])
        path_starts = edges[first_edge_indices]
        n_extra_edges = np.diff(first_edge_indices, append=len(edges)) - 1

        _, unique_indices, short_counts = np.unique(
            ngrams[starts[~has_edge]], return_index=True, return_counts=True
        )
        short_starts = starts[~has_edge][unique_indices]
        lengths = np.concatenate([n_extra_edges + order, remaining[short_starts]])
        positions = np.repeat(
            np.concatenate([path_starts, short_starts]) + lengths, lengths
        ) - _remaining_word_counts(lengths)
        weights = np.concatenate(
            [count_ids(ngrams)[ngrams[path_starts]], np.zeros_like(short_counts)]
        )
        endings = np.concatenate(
            [
                count_ids(ngrams[last_edges])[ngrams[path_starts + n_extra_edges]],
                short_counts,
            ]
        )
        return cls(order, vocabulary, codes[positions], lengths, weights, endings)

    def records(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges and end-of-segment corrections as rows of ``order`` codes, along with their weights.

        A correction is a path suffix shorter than an edge. The weights sum to the word count of the text.
        """
        remaining = _remaining_word_counts(self.lengths)
        weights = np.where(
            remaining >= self.order,
            self.weights.repeat(self.lengths),
            self.endings.repeat(self.lengths),
        )
        positions = np.flatnonzero(weights)
        records = sliding_window_view(np.pad(self.codes, (0, self.order)), self.order)[
            positions
        ]
        records *= np.arange(self.order) < remaining[positions, None]
        return records, weights[positions]

    def prefix_hashes(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Yield hashes of each record's prefixes, shortest first. Hashes are consistent across graphs."""
        word_hashes = hash_texts(self._words())
        hashes = np.uint64(0)
        for codes in records.T:
            hashes = (
                (hashes ^ hashes >> np.uint64(29)) + word_hashes[codes]
            ) * _HASH_MULTIPLIER
            yield hashes.view(np.int64)

    def spell(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode records into a text buffer and record offsets. Each decoded record contains ``order`` spaces."""
        text, offsets = flatten_binary_array(self._words().take(records.ravel()))
        return text, offsets[:: self.order]

    def _words(self) -> pa.Array:
        data = np.frombuffer(self.vocabulary, np.uint8)
        return build_binary_array(
            data, np.append(0, np.flatnonzero(data == ord(_WORD_END)) + 1)
        )


def build_graphs(text: bytes, order: int, block_bytes: int) -> Iterator[Graph]:
    """Yield graphs for blocks of about one to two times ``block_bytes``, whose records sum to those of the full text.

    The text must be normalised and contain at least one word. Long segments are split at a node that is included in
    both blocks, so no edge is lost. This creates a spurious segment end in the first block, whose corrections are
    cancelled by a negatively weighted graph of that node alone.
    """
    node_pattern = re.compile(rb" (?:[^ \n]+ +){%d}" % (order - 1))
    start = 0
    while len(text) - start > 2 * block_bytes and (
        node := node_pattern.search(text, start + block_bytes)
    ):
        yield Graph.of(text[start : node.end()] + PIECE_END, order)
        overlap = Graph.of(node[0] + PIECE_END, order)
        yield replace(overlap, endings=-overlap.endings)
        start = node.start()
    yield Graph.of(text[start:], order)


def count_ngrams(
    text: np.ndarray, weights: np.ndarray, order: int
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Aggregate decoded records from any graphs, yielding ``(size, ngrams, counts)`` for sizes ``order`` down to 0.

    Weights of identical edges are summed. A shorter n-gram's count is the sum of the counts of its one-word
    extensions plus its own corrections. The count of the empty n-gram is the total number of words.
    """
    spaces = np.flatnonzero(text == ord(_WORD_END)).astype(np.int32)
    sizes = (np.diff(spaces, prepend=np.int32(-1)) > 1).reshape(-1, order).sum(axis=1)
    bounds = np.zeros(2 * len(sizes) + 1, np.int32)
    bounds[2::2] = spaces[order - 1 :: order] + 1
    representatives = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for size in range(order, 0, -1):
        matching = np.flatnonzero(sizes == size)
        rows = np.concatenate([representatives, matching])
        row_weights = np.concatenate([counts, weights[matching]])
        bounds[1::2] = spaces[size - 1 :: order]
        ngrams = (
            build_binary_array(text, bounds, pa.string())
            .take(2 * rows)
            .dictionary_encode()
        )
        representatives, counts = np.zeros((2, len(ngrams.dictionary)), np.int64)
        representatives[ngrams.indices.to_numpy()] = rows
        np.add.at(counts, ngrams.indices.to_numpy(), row_weights)
        yield size, ngrams.dictionary, counts
    yield 0, pa.array([""]), counts.sum(keepdims=True)
