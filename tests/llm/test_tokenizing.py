"""Tests that per-word encoding produces the same token IDs as encoding the full text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from blotter.llm import tokenizing
from blotter.llm.tokenizing import Encoder
from blotter.llm.workers import row_ranges
from tests.llm.made_up import EDGE_CASE_TEXTS, reference_token_ids, tokenizer_file

FRAGMENTS = [
    *"aZé×Σİ中ก🙂19'.,;:!?#<- \t\r\n\x0b\x1c\x00\x85\u00a0\u1680\u2028\u3000\u0301\u0338",
    " ",
    "the",
    "'ll",
]


def assert_encoding_matches_reference(tokenizer_path: str, cuts_at_words: bool) -> None:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    letters = [
        chr(code_point) for code_point in range(0x140) if chr(code_point).isalpha()
    ]
    texts += ["".join(rng.choices([*letters, *" " * 40], k=60)) for _ in range(1000)]
    encoder = Encoder(Tokenizer.from_file(tokenizer_path).to_str())
    assert encoder.cuts_at_words == encoder.respells == cuts_at_words
    for row_slice in row_ranges(pa.array(texts), limit=20_000):
        token_ids, offsets = encoder.encode(pa.array(texts)[row_slice])
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_path, texts[row_slice])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "_SLOTS", 512)
    assert_encoding_matches_reference(tokenizer_file(name), cuts_at_words=True)


def test_prefix_space_tokenizer_disables_word_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_encoding_matches_reference(
        str(tmp_path / "prefixed.json"), cuts_at_words=False
    )


def test_batches_rows_by_byte_size_and_isolates_oversized_rows():
    ranges = row_ranges(pa.array(["é", "ab", "", "c", "too long", "d"]), limit=4)
    assert [(row_slice.start, row_slice.stop) for row_slice in ranges] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
