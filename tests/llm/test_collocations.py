"""Test de Bruijn graphs, phrase counts and collocations against brute-force n-gram counting."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.collocations import mine_collocations, score_phrases
from blotter.llm.de_bruijn import Graph, count_ngrams, build_graphs, normalise
from blotter.llm.phrase_counts import PhraseCountConfig, count_phrases, deal
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LOW_MEMORY_CONFIG = PhraseCountConfig(
    block_bytes=20_000, bucket_records=4000, max_crowded=60
)


def reference_counts(texts, order: int = 5) -> Counter:
    counts = Counter()
    for text in texts:
        lowercased = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + order, len(words)) + 1)
                counts.update(" ".join(words[start:end]) for end in ends)
    return counts


def count_by_language(rows) -> dict[str, Counter]:
    return {
        lang: reference_counts(
            text for _, text, doc_lang in rows if (doc_lang or "und") == lang
        )
        for lang in ("en", "fr", "und")
    }


def reference_collocations(rows, min_count: int, absorb_percent: int, top_k: int):
    for lang, counts in count_by_language(rows).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if " " in phrase and count >= min_count
        }
        scored = []
        for phrase, count in candidates.items():
            superphrase_counts = (
                other_count
                for other, other_count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if not any(
                100 * other_count >= absorb_percent * count
                for other_count in superphrase_counts
            ):
                words = phrase.split(" ")
                split_counts = [
                    (counts[" ".join(words[:split])], counts[" ".join(words[split:])])
                    for split in range(1, len(words))
                ]
                scores = [
                    1000 * count * counts[""] // (left * right)
                    for left, right in split_counts
                ]
                scored.append(
                    (
                        phrase,
                        count,
                        *split_counts[scores.index(min(scores))],
                        counts[""],
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        "of",
        "Of",
        "the",
        "a",
        "É",
        "é",
        "🙂",
        "ｚ",
        "new york",
        ".",
        ",",
        "\t",
        "\r\n",
        "we keep all rights to it",
    ]
    texts = [
        " ".join(rng.choices(fragments, [9, 1, 9, *[1] * 11], k=rng.randrange(90)))
        for _ in range(400)
    ]
    random_rows = [
        (doc_id, text, rng.choice(["en", "en", "fr", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *random_rows,
        *random_rows[:9],
        (0, "la " * 700, "fr"),
        *((*row, None) for row in edge_case_rows()),
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    parts=st.lists(
        st.sampled_from(["a ", "B ", "a b c d e f ", "c\t", ".", "é", "\n"])
    ),
    order=st.integers(2, 6),
)
def test_graph_ngram_counts_match_reference(parts, order):
    text = "".join(parts) + "a"
    graph = Graph.of(normalise(text.encode()), order)
    records, weights = graph.records()
    levels = count_ngrams(graph.spell(records)[0], weights, order)
    actual = [
        entry
        for _, phrases, counts in levels
        for entry in zip(phrases.to_pylist(), counts.tolist())
    ]
    assert sorted(actual) == sorted(reference_counts([text], order).items())


def test_unary_paths_are_stored_once_and_end_at_branches():
    graph = Graph.of(normalise(b"a b c d e f g. " * 9 + b"d e x. hi. hi"), order=3)
    words = np.array(graph.vocabulary.decode().split(" "))[graph.codes]
    paths = [" ".join(path) for path in np.split(words, np.cumsum(graph.lengths)[:-1])]
    expected = [("a b c d e", 9, 0), ("d e f g", 9, 9), ("d e x", 1, 1), ("hi", 0, 2)]
    assert list(zip(paths, graph.weights, graph.endings)) == expected


def test_hot_prefix_is_spread_across_buckets():
    graph = Graph.of(
        normalise(".".join(f"of the {i}" for i in range(4000)).encode()), order=3
    )
    hot_prefixes = np.unique(
        [hashes for hashes in graph.prefix_hashes(graph.records()[0][:2])]
    )

    def get_max_bucket_size(known_hot_prefixes: np.ndarray) -> int:
        return max(
            len(weights) // 4
            for weights in deal(graph, known_hot_prefixes, buckets=40, salt=5)[
                "weights"
            ].to_pylist()
        )

    assert (
        get_max_bucket_size(hot_prefixes[:0])
        >= 4000
        > 200
        > get_max_bucket_size(hot_prefixes)
    )


@pytest.mark.parametrize("counting", [PhraseCountConfig(), LOW_MEMORY_CONFIG])
def test_counts_are_exact_regardless_of_partitioning(spark, counting):
    rows = make_corpus() + [(1, "x " * 30_000, "fr")]
    assert_rows(
        count_phrases(documents(spark, rows), min_count=3, counting=counting),
        [
            (lang, phrase, len(phrase.split(" ")) if phrase else 0, count)
            for lang, counts in count_by_language(rows).items()
            for phrase, count in counts.items()
            if count >= 3
        ],
    )


def test_partial_counts_are_summed_for_edge_present_in_every_block(spark):
    rows = [(doc_id, "one two three", "en") for doc_id in range(40)]
    counts_df = count_phrases(
        documents(spark, rows),
        2,
        40,
        PhraseCountConfig(block_bytes=1, bucket_records=16),
    )
    phrases = "one", "two", "three", "one two", "two three"
    assert_rows(
        counts_df.select("phrase", "count"),
        [("", 120), *((phrase, 40) for phrase in phrases)],
    )


@pytest.mark.parametrize(("percent", "places"), [(100, 2000), (60, 25)])
def test_collocations_match_reference(spark, percent, places):
    docs_df = with_conflicting_columns(
        documents(spark, make_corpus()), "phrase", "rank", "salt"
    )
    collocations_df = mine_collocations(
        docs_df, min_count=6, absorb_percent=percent, per_language=places
    )
    assert_rows(
        collocations_df, reference_collocations(make_corpus(), 6, percent, places)
    )
    assert {
        dtype
        for name, dtype in collocations_df.dtypes
        if name not in ("lang", "phrase")
    } == {"bigint"}


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 10**16 + 7
    phrase_count = 10**15 + 3
    left = 3 * 10**15 + 1
    right = 10**15 + 9
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, phrase_count),
    ]
    scored_df = score_phrases(
        spark.createDataFrame(
            counts, "lang string, phrase string, n_words long, count long"
        )
    )
    assert_rows(
        scored_df,
        [
            (
                "en",
                "x y",
                phrase_count,
                left,
                right,
                total_words,
                1000 * phrase_count * total_words // (left * right),
            )
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .\n")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(documents(spark, rows)).isEmpty()


@settings(deadline=None, max_examples=200)
@given(st.text("aab    .", max_size=120), st.integers(2, 5), st.integers(1, 20))
def test_counts_match_reference_when_segments_span_blocks(text, order, block_bytes):
    actual = Counter()
    for graph in build_graphs(normalise(f"a{text}".encode()), order, block_bytes):
        records, weights = graph.records()
        for _, phrases, counts in count_ngrams(graph.spell(records)[0], weights, order):
            actual.update(dict(zip(phrases.to_pylist(), counts.tolist())))
    assert actual == reference_counts([f"a{text}"], order)


def test_graph_size_is_bounded_for_long_text_without_punctuation():
    sizes = [
        len(graph.records()[0])
        for graph in build_graphs(normalise(random_text(0, 40_000).encode()), 5, 7000)
    ]
    assert len(sizes) > 40 and max(sizes) < 2100
