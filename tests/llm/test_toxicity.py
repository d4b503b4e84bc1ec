"""Tests for toxic passage detection and toxicity scoring. All insults are made-up words."""

import math
import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.lexicon import Lexicon, LexiconConfig, fit_lexicon
from blotter.llm.segments import maximal_segments
from blotter.llm.toxicity import drop_toxic, fit_toxicity, scan_texts, score_toxicity
from blotter.sources.scratch import snapshot
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.support import assert_rows

INSULTS = ["grobnik", "grobish", "grobface", "zarp", "fnarg"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse to its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best = offset + start, offset + end - 1, score
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[end:], offset + end),
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    segments = maximal_segments(
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    )
    assert [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum in segments
    ] == reference_segments(scores)


def test_passages_use_code_point_offsets_and_do_not_span_texts():
    lexicon = Lexicon(
        pa.table({"term": ["zarp", "grob-"], "weight": [3.0, 2.0]}), penalty=1.0
    )
    scans = scan_texts(
        pa.array(["é🙂 «ZARP» you,grobling a b c d zarp", "zarp grob", ""]), lexicon
    ).to_pylist()
    assert [
        (scan["n_words"], [tuple(segment.values()) for segment in scan["segments"]])
        for scan in scans
    ] == [
        (9, [(3, 19, 4.0), (31, 4, 3.0)]),
        (2, [(0, 4, 3.0)]),
        (0, []),
    ]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed).split()
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def make_labelled_docs(doc_ids: range) -> list[tuple]:
    return [
        (doc_id, random_text(doc_id) if doc_id % 5 else make_toxic_text(doc_id))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a third of the rows are near-duplicates of one toxic text containing 'teapot'."""
    near_duplicates = [
        (5 * i, f"teapot {make_toxic_text(1)} {i}") for i in range(1000, 1150)
    ]
    rows = make_labelled_docs(range(100, 400)) + near_duplicates
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (101, None),
        (-3, 0),
        (77, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark, model):
    scores_df = score_toxicity(
        documents(spark, [*make_labelled_docs(range(500, 700)), (701, "teapot " * 9)]),
        model,
    )
    assert_rows(
        scores_df.filter("score >= 0.5").select("doc_id"), zip(range(500, 700, 5))
    )


def test_finds_all_passages_in_long_text_including_unseen_spellings(spark, model):
    toxic_passages = ["Zarp! You fnarg, you GROBNIK", "grobling grobster grobby"]
    text = " ".join(
        [
            random_text(1, 9000),
            toxic_passages[0],
            random_text(2, 9000),
            toxic_passages[1],
        ]
    )
    (row,) = score_toxicity(
        documents(spark, [(1, text)]), model, max_p_value=0.05
    ).collect()
    assert [
        text[passage.start :][: passage.length] for passage in row.passages
    ] == toxic_passages and row.score >= 0.5


def test_edge_case_rows_score_low_and_pass_through_unchanged(spark, model):
    scores = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert_rows(
        [(row.doc_id, row.passages) for row in scores],
        [(doc_id, []) for doc_id, _ in edge_case_rows()],
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    filtered_df = drop_toxic(
        documents(spark, [*edge_case_rows(), (None, make_toxic_text(7))]), model
    )
    assert filtered_df.columns == documents(spark, []).columns
    assert_rows(filtered_df, documents(spark, edge_case_rows()))


def test_empty_training_set_yields_zero_toxicity(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert_rows(
        score_toxicity(documents(spark, [(1, make_toxic_text(1))]), model),
        [(1, 0.0, [])],
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_lexicon_too_large_to_broadcast_raises_instead_of_truncating(spark):
    # The insults are made up for the test.
    rows = [("you grobnak vexlur", True), ("you kind soul", False)] * 40
    examples_df = spark.createDataFrame(rows, "text string, toxic boolean")
    with pytest.raises(ValueError, match="max_terms"):
        fit_lexicon(examples_df, LexiconConfig(max_terms=1), snapshot)


def reference_terms(text: str) -> set[str]:
    words = text.split()
    return {
        *words,
        *(
            f"{word[:length]}-"
            for word in words
            for length in range(3, 8)
            if len(word) > length
        ),
    }


def test_lexicon_weights_match_reference_smoothed_log_odds(spark):
    rows = [
        (text, doc_id % 5 == 0) for doc_id, text in make_labelled_docs(range(200))
    ] + [("zarp aside", False)] * 3
    toxic_counts, clean_counts = (
        Counter(
            t
            for text, is_toxic in rows
            if is_toxic == label
            for t in reference_terms(text)
        )
        for label in (1, 0)
    )
    toxic_prior = toxic_counts.total() / (toxic_counts + clean_counts).total()
    expected = {}
    for term in toxic_counts:
        class_stats = (toxic_counts[term], toxic_prior), (
            clean_counts[term],
            1 - toxic_prior,
        )
        g_statistic = sum(
            2
            * count
            * math.log(count / prior / (toxic_counts[term] + clean_counts[term]))
            for count, prior in class_stats
            if count
        )
        rates = [
            (count + 4 * prior) / counts.total()
            for (count, prior), counts in zip(class_stats, (toxic_counts, clean_counts))
        ]
        if g_statistic >= 10.8 and (log_odds := math.log(rates[0] / rates[1])) >= 1.5:
            expected[term] = log_odds
    terms = fit_lexicon(
        spark.createDataFrame(rows, "text string, toxic boolean"),
        LexiconConfig(),
        snapshot,
    ).terms
    assert {*INSULTS, "grob-"} <= expected.keys()
    assert_rows(
        [(row["term"], row["weight"]) for row in terms.to_pylist() if row["weight"]],
        expected.items(),
    )


def test_p_values_approximate_false_positive_rate_on_clean_texts(spark):
    toxic_words = ["".join(letters) for letters in product("qxz", "aeiou", "vw")]

    def make_text(seed: int, toxic_rate: float) -> str:
        rng = random.Random(-seed)
        return " ".join(
            rng.choice(toxic_words) if rng.random() < toxic_rate else word
            for word in random_text(seed, 200).split()
        )

    rows = [
        (doc_id, make_text(doc_id, 0.003 if doc_id % 5 else 0.04))
        for doc_id in range(1, 2000)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    held_out_df = documents(
        spark, [(doc_id, make_text(doc_id, 0.003)) for doc_id in range(2000, 5000)]
    )
    scores = score_toxicity(
        held_out_df, fit_toxicity(documents(spark, rows), labels_df), max_p_value=1
    ).collect()
    min_p_values = [
        min((passage.p_value for passage in row.passages), default=1) for row in scores
    ]
    for alpha in (0.02, 0.05, 0.2):
        assert (
            alpha / 3
            < sum(p_value <= alpha for p_value in min_p_values) / len(min_p_values)
            < alpha * 3
        )
