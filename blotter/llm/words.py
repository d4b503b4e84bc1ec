"""Batch tokenization into words and punctuation, dictionary-encoded so later steps run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.workers import build_binary_array, flatten_binary_array, hash_texts

_SPACE, _MARK, _LETTER = range(3)
_KIND_OF_BYTE = bytes(
    (
        _LETTER
        if byte > 127 or chr(byte).isalnum()
        else _SPACE if bytes([byte]).isspace() else _MARK
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts, in order. Text ``i`` spans ``rows[i]`` to ``rows[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_texts(self.distinct)[self.codes]


def split_tokens(texts: pa.Array, with_marks: bool) -> Tokens:
    """Split texts into runs of alphanumeric or non-ASCII characters, plus ASCII punctuation runs if ``with_marks``."""
    data, offsets = flatten_binary_array(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(
        byte_kinds[boundaries[:-1]] >= (_MARK if with_marks else _LETTER)
    )
    encoded = (
        build_binary_array(data, boundaries, pa.string())
        .take(token_indices)
        .dictionary_encode()
    )
    starts = boundaries[token_indices]
    row_offsets = np.searchsorted(starts, offsets)
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_offsets,
        starts,
        boundaries[token_indices + 1],
    )
