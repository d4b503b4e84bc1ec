"""Test multiway differencing (Karmarkar-Karp) and lossless sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from blotter.llm.differencing import partition
from blotter.llm.packing import Packer, Piece, pack_windows
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    reference_token_ids,
    random_text,
    tokenizer_file,
)


def reference_differencing(sizes: list[int], n_windows: int) -> list[int]:
    partials = [[size] + [0] * (n_windows - 1) for size in sizes]
    while len(partials) > 1:
        *partials, second, first = sorted(
            partials, key=lambda loads: max(loads) - min(loads)
        )
        partials.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(filter(None, partials[0]))


@pytest.mark.parametrize("count", [1, 2, 3, 7, 25, 60])
def test_sparse_differencing_matches_dense_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 50)
    windows = partition(sizes, count)
    assert sorted(load for load, _ in windows) == reference_differencing(sizes, count)
    assert sorted(item for _, items in windows for item in items) == list(range(50))
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def pack_sizes(sizes: list[int], max_padding: float) -> list[list[int]]:
    pieces = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]
    windows = list(pack_windows(pieces, 100, max_padding))
    packed_pieces = [piece for window in windows for piece in window]
    token_records = [
        (piece.doc_id, position, token)
        for piece in packed_pieces
        for position, token in enumerate(piece.ids, piece.start)
    ]
    assert sorted(token_records) == [
        (doc_id, position, position)
        for doc_id, size in enumerate(sizes)
        for position in range(size)
    ]
    return [[len(piece.ids) for piece in window] for window in windows]


def test_windows_are_added_until_none_exceeds_capacity():
    assert sorted(map(sum, pack_sizes([60, 60, 60, 10, 10], max_padding=1))) == [
        60,
        70,
        70,
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        [51] * 200,
        [99] * 150 + [1],
        [1] * 350,
        random.Random(0).choices(range(1, 100), k=500),
    ],
    ids=["just over half", "nearly full", "tiny", "mixed"],
)
def test_packing_respects_max_padding(sizes):
    loads = list(map(sum, pack_sizes(sizes, max_padding=0.02)))
    assert max(loads) <= 100 and (len(loads) - 1) * 98 <= sum(sizes)


def test_every_token_is_packed_exactly_once_into_contiguous_sequences(spark):
    rows = edge_case_rows() + [(100 + i, random_text(i, i)) for i in range(60)]
    packer = Packer(
        tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=96, pool_size=25
    )
    pieces = packer.pieces(documents(spark, rows)).collect()

    def explode_tokens(doc_id, doc_tokens, start, ids):
        return [
            (str(doc_id), doc_tokens, position, token)
            for position, token in enumerate(ids, start)
        ]

    actual = [
        explode_tokens(
            row.doc_id,
            row.doc_tokens,
            row.start,
            np.frombuffer(row.ids, "<u4").tolist(),
        )
        for row in pieces
    ]
    encoded = reference_token_ids(packer.tokenizer_file, [text for _, text in rows], 0)
    expected = [
        explode_tokens(doc_id, len(ids), 0, ids)
        for (doc_id, _), ids in zip(rows, encoded)
    ]
    assert sorted(record for records in actual for record in records) == sorted(
        record for records in expected for record in records
    )
    assert all(row.length == min(96, row.doc_tokens - row.start) for row in pieces)

    spans_by_sequence = defaultdict(list)
    for row in pieces:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 96


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    packer = Packer(tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=8)
    for text, padding in (("a b c", []), ("a b", [7] * 5)):
        (sequence,) = packer.sequences(
            documents(spark, [(5, text)]), pad_id=7
        ).collect()
        (ids,) = reference_token_ids(packer.tokenizer_file, [text], 0)
        assert (sequence.doc_ids, sequence.lengths) == ([5], [len(ids)])
        assert np.frombuffer(sequence.input_ids, "<u4").tolist() == ids + padding
    assert packer.pieces(documents(spark, [])).isEmpty()
