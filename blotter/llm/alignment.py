"""Align two tokenizations of the same text for cross-vocabulary distillation.

Side A is a byte-level vocabulary and side B is a SentencePiece model. The text is split at every byte offset where
both sides end a token. The tokens between two shared boundaries form a *group*, and the group's last A and B tokens
form a *link*.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.columns import select_id_and_text
from blotter.llm.vocabularies import ByteLevelEncoder, SentencePieceEncoder
from blotter.llm.workers import (
    build_binary_array,
    chunk_batches,
    flatten_binary_array,
    lengths_to_offsets,
    ship_package,
)

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
_ALIGNMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", *_COUNT_COLUMNS)]
    + [("groups", pa.string()), ("links", pa.binary())]
)

# Separators that follow an id in ``groups``: within a side, after the last A id, and after the last B id.
_SEPARATORS = ",|;"

# Each input byte needs about 100 bytes of memory across the arrays of both sides.
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class _Side:
    """One tokenizer's output for a batch: token ``ids``, row offsets, decoded bytes and per-token byte offsets."""

    ids: np.ndarray
    rows: np.ndarray
    spelt: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(
        cls, encoder: ByteLevelEncoder | SentencePieceEncoder, texts: pa.Array
    ) -> "_Side":
        ids, row_offsets = encoder.encode(texts)
        return cls(ids, row_offsets, *flatten_binary_array(encoder.spellings.take(ids)))

    def spells(self, texts: pa.Array) -> pa.Array:
        return pc.equal(
            build_binary_array(self.spelt, self.byte_offsets[self.rows]),
            texts.cast(pa.binary()),
        )

    def group_offsets(self, other: "_Side") -> np.ndarray:
        """Return each group's start offset in this side's tokens, followed by the last group's end offset."""
        is_boundary = np.zeros(len(self.spelt) + 1, bool)
        is_boundary[other.byte_offsets] = True
        return np.flatnonzero(is_boundary[self.byte_offsets])


class Aligner:
    """Aligns the A and B tokenizations of batches of texts."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._encoders = ByteLevelEncoder(a_definition), SentencePieceEncoder(b_model)
        ids = range(max(len(encoder.spellings) for encoder in self._encoders))
        self._labels = pa.array(
            [f"{token}{separator}" for token in ids for separator in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Align a batch of texts and return all ``align_tokens`` columns except ``doc_id``."""
        a, b = self._sides(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        a_groups = a.group_offsets(b)
        b_groups = b.group_offsets(a)
        last_a = a_groups[1:] - 1
        last_b = b_groups[1:] - 1
        row_offsets = np.searchsorted(a_groups, a.rows)

        # Each group lists its A ids followed by its B ids.
        sizes = np.stack([np.diff(a_groups), np.diff(b_groups)], axis=1).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        labels = np.empty(len(is_b), np.uint32)
        labels[~is_b], labels[is_b] = a.ids * len(_SEPARATORS), b.ids * len(_SEPARATORS)
        side_ends = lengths_to_offsets(sizes) - 1
        labels[side_ends[1::2]] += _SEPARATORS.index("|")
        labels[side_ends[2::2]] += _SEPARATORS.index(";")
        label_bytes, offsets = flatten_binary_array(self._labels.take(labels))
        return {
            "n_a": np.diff(a.rows),
            "n_b": np.diff(b.rows),
            "n_groups": np.diff(row_offsets),
            "groups": pc.ascii_rtrim(
                build_binary_array(label_bytes, offsets[a.rows + b.rows], pa.string()),
                ";",
            ),
            "links": build_binary_array(
                np.stack([a.ids[last_a], b.ids[last_b]], axis=1).ravel(),
                2 * row_offsets,
            ),
        }

    def align_long(
        self, text: bytes, chunk_bytes: int
    ) -> dict[str, pa.Array | np.ndarray]:
        """Align one long text in chunks of about ``chunk_bytes``, with the same result as ``align``."""
        parts = [
            self.align(pa.array([chunk], pa.string()))
            for chunk in self._stretches(text, chunk_bytes)
        ]
        if not all(part["n_groups"][0] for part in parts):
            return self.align(pa.array([""]))
        return {
            **{name: sum(part[name] for part in parts) for name in _COUNT_COLUMNS},
            "groups": pa.array([";".join(part["groups"][0].as_py() for part in parts)]),
            "links": pa.array([b"".join(part["links"][0].as_py() for part in parts)]),
        }

    def _stretches(self, text: bytes, size: int) -> Iterator[bytes]:
        """Split text at spaces that are token boundaries on both sides. ``align`` restores each dropped space."""
        start = 0
        if all(encoder.cuts_at_words for encoder in self._encoders):
            for offset in range(0, len(text) - size, size):
                spaces = offset + self._encoders[1].dividing_spaces(
                    np.frombuffer(text, np.uint8, size, offset)
                )
                if len(spaces):
                    yield text[start : spaces[-1]]
                    start = spaces[-1] + 1
        yield text[start:]

    def _sides(self, texts: pa.Array) -> list[_Side]:
        """Tokenize with both encoders. A text that fails to round-trip on either side gets no tokens."""
        sides = [_Side.of(encoder, texts) for encoder in self._encoders]
        is_lossless = pc.and_(*(side.spells(texts) for side in sides))
        if pc.all(is_lossless).as_py():
            return sides
        return [
            _Side.of(encoder, pc.if_else(is_lossless, texts, ""))
            for encoder in self._encoders
        ]


@lru_cache(maxsize=1)
def _get_aligner(a_definition: str, b_model: bytes) -> Aligner:
    return Aligner(a_definition, b_model)


def align_tokens(
    documents: DataFrame, a_file: str, b_file: str, chunk_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Prefix each ``text`` with a space, encode it with both vocabularies, and align the two token sequences.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` as a string of the form
    ``a1,a2|b1;a3|b2,b3``, and ``links`` as (A id, B id) pairs of little-endian uint32.

    Null and empty texts produce no tokens, as do texts that fail to round-trip byte for byte on either side, such as
    those containing U+2581. Special token strings are treated as plain text. Long texts are processed ``chunk_bytes``
    at a time without truncation, which bounds task memory and does not affect results. Each input row produces one
    output row, even if its ``doc_id`` is null or duplicated. Empty input gives empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast(
        (Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes())
    )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, limit=chunk_bytes):
            aligner = _get_aligner(*files.value)
            first_text = chunk["text"][0].as_buffer()
            if first_text.size > chunk_bytes:
                columns = aligner.align_long(first_text.to_pybytes(), chunk_bytes)
            else:
                columns = aligner.align(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **columns}, _ALIGNMENT_SCHEMA
            )

    return select_id_and_text(documents).mapInArrow(
        align_partition, from_arrow_schema(_ALIGNMENT_SCHEMA)
    )
