"""Test lossless round trips and random access for Re-Pair grammars and their shard files."""

import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from blotter.llm.grammar import compress
from blotter.llm.grammar_shards import read_documents, read_span, write_token_shards
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    reference_token_ids,
    random_text,
    tokenizer_file,
)
from tests.support import assert_rows

phrases = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=5), st.integers(1, 12)), max_size=25
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(phrases=phrases, min_count=st.integers(2, 4), data=st.data())
def test_grammar_replaces_frequent_pairs_and_expands_any_span(phrases, min_count, data):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = compress(np.array(ids, np.uint32), min_count)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(grammar)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    pair_counts = Counter(
        pair for pair in pairwise(grammar.sequence) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < min_count


def test_most_frequent_pair_becomes_first_rule():
    grammar = compress(np.array([0, 1, 2, 3, 1, 2, 0, 1, 2]), min_count=2)
    assert list(zip(grammar.lefts, grammar.rights, grammar.lengths)) == [
        (1, 2, 2),
        (0, 4, 3),
    ]
    assert grammar.sequence.tolist() == [5, 3, 4, 5]


def test_compresses_long_runs_and_repeated_passages():
    assert len(compress(np.zeros(2**16, np.uint32)).lefts) == 14
    passage = np.random.default_rng(0).permutation(5000)
    assert len(compress(np.tile(passage, 20)).sequence) < 60


def reference_grammar_size(ids: list[int], min_count: int) -> int:
    """Return the grammar size (sequence length plus two per rule) when Re-Pair replaces one pair at a time."""
    text, n_rules = "".join(map(chr, ids)), 0
    while (
        text.count(
            pair := max(
                sorted({left + right for left, right in pairwise(text)}), key=text.count
            )
        )
        >= min_count
    ):
        text, n_rules = text.replace(pair, chr(1000 + n_rules)), n_rules + 1
    return len(text) + 2 * n_rules


def test_grammar_size_is_close_to_sequential_reference():
    ids = list(random_text(1, 400).encode())
    grammar = compress(np.array(ids))
    assert (
        len(grammar.sequence) + 2 * len(grammar.lefts)
        <= 1.1 * reference_grammar_size(ids, 4)
        < len(ids) / 2
    )


def test_document_longer_than_shard_is_compressed_in_bounded_memory():
    ids = np.tile(
        np.random.default_rng(0).integers(500, size=300, dtype=np.uint32), 2000
    )
    tracemalloc.start()
    grammar = compress(ids, window=10_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < ids.nbytes and np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    rows = edge_case_rows() + [(1000 - i, random_text(i % 7)) for i in range(60)]
    shard_dir = str(tmp_path_factory.mktemp("shards") / "tokens")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    write_token_shards(
        documents(session, rows), shard_dir, tokenizer_path, end_id=1, shard_tokens=1500
    )
    return shard_dir, list(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids(tokenizer_path, [text for _, text in rows], 1),
        )
    )


def unpack_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_documents_round_trip_in_id_order(spark, stored):
    shard_dir, expected = stored
    rows = read_documents(spark, shard_dir).orderBy("start").collect()
    assert_rows([(row.doc_id, unpack_ids(row)) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(unpack_ids(row)) for row in rows[:-1]),
    ]
    assert all(row.n_tokens == len(unpack_ids(row)) for row in rows)


def test_random_access_by_doc_id_range_or_token_span(spark, stored):
    shard_dir, _ = stored
    rows = read_documents(spark, shard_dir).orderBy("start").collect()
    assert_rows(
        read_documents(spark, shard_dir, between=(21, 950)),
        [row for row in rows[2:] if 21 <= row.doc_id <= 950],
    )
    token_stream = [token for row in rows for token in unpack_ids(row)]
    for start, stop in [
        (77, 78),
        (len(token_stream) - 9000, len(token_stream) + 5),
        (5, 5),
    ]:
        chunks = sorted(read_span(spark, shard_dir, start, stop).collect())
        assert [
            token for chunk in chunks for token in unpack_ids(chunk)
        ] == token_stream[start:stop]


def test_empty_input_writes_readable_output_and_overwrite_raises(spark, tmp_path):
    shard_dir = str(tmp_path / "tokens")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    write_token_shards(documents(spark, []), shard_dir, tokenizer_path, end_id=1)
    assert (
        read_documents(spark, shard_dir).isEmpty()
        and read_span(spark, shard_dir, 0, 9).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, []), shard_dir, tokenizer_path, end_id=1)
