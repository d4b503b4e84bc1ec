"""Test token alignment and link counts against a reference built on tokenizers, SentencePiece and Counter."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from blotter.llm.alignment import Aligner, align_tokens
from blotter.llm.link_counts import SpillConfig, count_links, merge_runs
from blotter.llm.vocabularies import SentencePieceEncoder
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    reference_token_ids,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows

TOKENIZER_FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file(
    "piece_bpe_32k.model"
)
FRAGMENTS = [
    *"aZéΣ中🙂19'.,;}!?#<- \t\r\n\x00 　́",
    " ",
    "the",
    "'ll",
    ";\r",
    "<s>",
    "<0x41>",
    "tion",
]


def rows() -> list[tuple]:
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    return edge_case_rows() + list(
        enumerate([*random_texts, "a ▁ is read back as a space"], start=100)
    )


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    """Return the expected alignment groups for each text as (tokenizer A ids, tokenizer B ids) pairs."""
    a_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    b_tokenizer = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    codepoint_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: byte not in alphabet))
    )

    def decode_b_token(token: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    groups_per_text = []
    for text, a_ids in zip(
        texts,
        reference_token_ids(TOKENIZER_FILES[0], [f" {text or ''}" for text in texts]),
    ):
        ids = a_ids, b_tokenizer.encode(text or "")
        a_token_bytes = [
            bytes(
                codepoint_to_byte[ord(char)] for char in a_tokenizer.id_to_token(token)
            )
            for token in a_ids
        ]
        token_bytes, groups = (
            a_token_bytes,
            list(map(decode_b_token, ids[1])),
        ), defaultdict(lambda: ([], []))
        if text and all(b"".join(side) == f" {text}".encode() for side in token_bytes):
            end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
            shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
            for side in (0, 1):
                for token, group_index in zip(
                    ids[side],
                    accumulate(
                        (end in shared_boundaries for end in end_offsets[side]),
                        initial=0,
                    ),
                ):
                    groups[group_index][side].append(token)
        groups_per_text.append(list(groups.values()))
    return groups_per_text


@pytest.mark.parametrize(
    "spilling", [SpillConfig(), SpillConfig(block_links=200, radix_bits=1, fan_in=4)]
)
def test_groups_and_link_counts_match_reference(spark, spilling):
    doc_ids, texts = zip(*rows())
    groups = reference_groups(texts)
    links = [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    result = count_links(
        align_tokens(documents(spark, rows()), *TOKENIZER_FILES), spilling
    )
    assert_rows(
        result.pairs,
        [(a, b, count, count == max_counts[b]) for (a, b), count in counts.items()],
    )
    assert_rows(
        result.documents,
        [
            (
                doc_id,
                *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
                len(doc_groups),
                ";".join(
                    "|".join(",".join(map(str, side)) for side in group)
                    for group in doc_groups
                ),
                len(doc_links),
                sum(counts[link] == max_counts[link[1]] for link in doc_links),
                sum(counts[link] for link in doc_links),
            )
            for doc_id, doc_groups, doc_links in zip(doc_ids, groups, links)
        ],
    )
    assert groups[-1] == groups[0] == groups[1] == [] and all(groups[2:10])


@pytest.mark.parametrize("chunk_bytes", [5, 23])
def test_alignment_is_independent_of_chunk_size(spark, chunk_bytes):
    docs_df = documents(
        spark,
        [row for row in rows() if len(row[1] or "") < 1000]
        + [(7, "it ends in a space ")],
    )
    assert_rows(
        align_tokens(docs_df, *TOKENIZER_FILES, chunk_bytes),
        align_tokens(docs_df, *TOKENIZER_FILES),
    )


def test_chunking_reduces_peak_memory_for_long_text():
    aligner = Aligner(
        Path(TOKENIZER_FILES[0]).read_text("utf-8"),
        Path(TOKENIZER_FILES[1]).read_bytes(),
    )
    text = random_text(0, 150_000)

    def measure_peak_bytes(align_fn, *args) -> int:
        tracemalloc.start()
        align_fn(*args)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert (
        measure_peak_bytes(aligner.align_long, text.encode(), 2**14)
        < measure_peak_bytes(aligner.align, pa.array([text])) / 2
    )


def test_sentencepiece_encoder_splits_at_word_boundaries():
    with open(TOKENIZER_FILES[1], "rb") as model_file:
        assert SentencePieceEncoder(model_file.read()).cuts_at_words


def test_merge_runs_marks_all_tied_pairs_as_best():
    key1 = (7 << 32) + 1
    key2 = (7 << 32) + 2
    key3 = (7 << 32) + 3
    other_key = (8 << 32) + 1
    merged = merge_runs(
        [[(key1, 2), (key3, 1)], [(key1, 1), (key2, 3), (other_key, 1)], []]
    )
    assert list(merged) == [
        (key1, 3, True),
        (key2, 3, True),
        (key3, 1, False),
        (other_key, 1, True),
    ]


def test_extra_columns_are_preserved_and_null_links_count_as_zero(spark):
    aligned_df = spark.createDataFrame([(bytes(16),), (None,)], "links binary")
    counts_df = count_links(
        with_conflicting_columns(aligned_df, "n_best", "radix")
    ).documents
    assert_rows(
        counts_df,
        [
            (*["own"] * (len(CONFLICTING_COLUMNS) + 1), *counts)
            for counts in [(2, 2, 4), (0, 0, 0)]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    result = count_links(align_tokens(documents(spark, []), *TOKENIZER_FILES))
    assert result.documents.isEmpty() and result.pairs.isEmpty()
