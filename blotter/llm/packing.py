"""Pack documents into training sequences of similar length, filled close to capacity."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.columns import select_id_and_text
from blotter.llm.differencing import partition
from blotter.llm.tokenizing import ID_TYPE, EncodedRows, make_row_encoder

_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padded_length",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PLACEMENT_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "input_ids": pa.binary(),
    }
)
_SEQUENCES_PER_BATCH = 512
_SEQUENCES_PER_TASK = 2**33


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


def padded_length(length: int, capacity: int) -> int:
    """Return the padded sequence length: ``length`` if it is a power of two, otherwise ``capacity``."""
    return length if length.bit_count() == 1 else capacity


def pack_windows(
    pieces: list[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Partition pieces into windows by multiway differencing, adding windows while any exceeds capacity.

    If more windows would push the padding fraction above ``max_padding``, the overflow is split off instead and
    repacked with the pieces from underfilled windows.
    """
    min_load = max(capacity * (1 - max_padding), 1)
    while pieces:
        sizes = [len(piece.ids) for piece in pieces]
        num_windows = math.ceil(sum(sizes) / capacity)
        max_windows = int(sum(sizes) / min_load)
        assignments = partition(sizes, num_windows)
        while (
            has_overflow := max(assignments)[0] > capacity
        ) and num_windows < max_windows:
            num_windows = min(num_windows + math.ceil(num_windows / 100), max_windows)
            assignments = partition(sizes, num_windows)

        remaining_pieces = []
        for load, indices in assignments:
            window = []
            free_space = capacity if load >= min_load or not has_overflow else 0
            for piece in sorted(
                (pieces[index] for index in indices), key=lambda piece: len(piece.ids)
            ):
                if len(piece.ids) <= free_space:
                    window.append(piece)
                elif free_space > 0:
                    window.append(piece.part(0, free_space))
                    remaining_pieces.append(piece.part(free_space))
                else:
                    remaining_pieces.append(piece)
                free_space -= len(piece.ids)
            if window:
                yield window
        pieces = remaining_pieces


def _pack_sequences(
    rows: EncodedRows, capacity: int, max_padding: float, pool_size: int
) -> Iterator[list[Piece]]:
    pool = []
    for doc_id, ids in rows:
        document = Piece(doc_id, len(ids), 0, ids)
        tail_start = len(ids) - len(ids) % capacity
        for start in range(0, tail_start, capacity):
            yield [document.part(start, start + capacity)]
        if tail_start < len(ids):
            pool.append(document.part(tail_start))
        if len(pool) == pool_size:
            yield from pack_windows(pool, capacity, max_padding)
            pool = []
    yield from pack_windows(pool, capacity, max_padding)


@dataclass(frozen=True)
class Packer:
    """Tokenizes documents, appends ``end_id`` to each, and packs them into sequences of at most ``capacity`` tokens.

    Long documents are first split into full sequences. The remainders are packed by ``pack_windows``, ``pool_size``
    at a time, so no shuffle is needed. Sequences are added until none exceeds capacity, so a document that fits in
    one is never split. A ``max_padding`` below 1 instead caps a pool's padding at that fraction plus one sequence.
    Pieces of equal size are processed in row order.

    Sequence ids are unique but not consecutive. Null or empty text encodes to just the end id. Every row is packed,
    even if its ``doc_id`` is null or duplicated. Empty input produces no sequences. Other columns are ignored.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 1024
    max_padding: float = 1.0
    pool_size: int = 4096

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Return one row per piece, with its document and sequence offsets and its ``ids`` as uint32 bytes."""

        def build_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
            offset = 0
            padded_size = padded_length(
                sum(len(piece.ids) for piece in pieces), self.capacity
            )
            for doc_id, doc_tokens, start, ids in pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, padded_size, ids.tobytes()
                offset += len(ids)

        return self._pack(documents, build_rows, _PIECE_SCHEMA)

    def sequences(self, documents: DataFrame, pad_id: int) -> DataFrame:
        """Return one row per sequence, with padded ``input_ids`` as uint32 bytes and ``lengths`` for an attention mask."""

        def build_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
            lengths = [len(piece.ids) for piece in pieces]
            padding = np.full(
                padded_length(sum(lengths), self.capacity) - sum(lengths),
                pad_id,
                ID_TYPE,
            )
            input_ids = np.concatenate([*(piece.ids for piece in pieces), padding])
            yield sequence_id, [
                piece.doc_id for piece in pieces
            ], lengths, input_ids.tobytes()

        return self._pack(documents, build_rows, _SEQUENCE_SCHEMA)

    def _pack(
        self,
        documents: DataFrame,
        build_rows: Callable[..., Iterable[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        encode_rows = make_row_encoder(
            documents.sparkSession, self.tokenizer_file, self.end_id
        )

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sequences = _pack_sequences(
                encode_rows(batches), self.capacity, self.max_padding, self.pool_size
            )
            rows = []
            for sequence_id, pieces in zip(
                count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK), sequences
            ):
                if rows and sequence_id % _SEQUENCES_PER_BATCH == 0:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows = []
                rows.extend(build_rows(sequence_id, pieces))
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema)

        return select_id_and_text(documents).mapInArrow(
            pack_partition, from_arrow_schema(schema)
        )
