"""Test data mixing: source quotas, min-cost flow from patterns to sources, and document sampling."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from blotter.llm.columns import WORD_PATTERN
from blotter.llm.flow import min_cost_max_flow, allocate_quotas
from blotter.llm.mixing import MixConfig, allocate, mix
from blotter.sources.scratch import snapshot
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.support import assert_rows, get_query_plan


def test_quota_above_source_limit_is_redistributed_by_weight():
    weights = {"a": 3, "b": 1, "c": 2, None: 2, "z": 0}
    limits = {"a": 10, "b": 99, "c": 30, None: 99, "z": 99}
    assert allocate_quotas(100, weights, limits) == approx(
        {"a": 10, "b": 20, "c": 30, None: 40, "z": 0}
    )
    assert allocate_quotas(1000, weights, limits) == {**limits, "z": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {
        tuple(pattern): rng.randint(1, 2)
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac", "abc"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flows(flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n_words in zip(edges, flows):
            outflow[pattern] += n_words
            inflow[source] += n_words
        is_feasible = all(
            outflow[key] <= 2 * size for key, size in sizes.items()
        ) and not inflow - Counter(quotas)
        return is_feasible, sum(flows), -(outflow - Counter(sizes)).total()

    solution = min_cost_max_flow(sizes, quotas, max_epochs=2)
    candidate_flows = product(
        *(
            range(min(2 * sizes[pattern], quotas[source]) + 1)
            for pattern, source in edges
        )
    )
    assert score_flows([solution[source][pattern] for pattern, source in edges]) == max(
        map(score_flows, candidate_flows)
    )


def test_allocation_is_deterministic_and_within_half_a_document_of_targets(spark):
    sources = ["Z"] * 40 + ["a"] * 1200 + ["é"] * 500 + [None] * 700
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 10), None, source)
        for doc_id, source in enumerate(sources)
    ]
    config = MixConfig((3, 1, 2), budget=1.0)
    docs_df = documents(spark, rows)
    allocation_df = allocate(docs_df, config)
    totals_df = allocation_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    words_per_weight = (23_180 - 760) / 6
    expected = [
        ("Z", 380, 760.0, 2, 2),
        ("a", 11_400, words_per_weight, 0, 1),
        ("é", 4750, 2 * words_per_weight, 1, 2),
    ]
    assert_rows(
        totals_df.drop("sum(taken)"),
        [*expected, (None, 6650, 3 * words_per_weight, 1, 2)],
    )
    assert all(
        abs(sampled_words - target) <= 7.5
        for _, _, target, sampled_words, *_ in totals_df.collect()
    )
    assert_rows(allocate(docs_df.repartition(5), config), allocation_df)
    assert (
        not allocate(docs_df, MixConfig((3, 1, 2), budget=1.0, seed=1))
        .exceptAll(allocation_df)
        .isEmpty()
    )


def test_multi_source_documents_are_assigned_to_minimise_repetition(spark):
    tags = (
        [["web"]] * 100
        + [["web", "code"], ["code", "web", "web"]] * 30
        + [["code"]] * 20
        + [[], None]
    )
    rows = [
        (doc_id, random_text(doc_id, 10), doc_tags)
        for doc_id, doc_tags in enumerate(tags)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags array<string>"
    )
    allocation_df = allocate(
        docs_df,
        MixConfig({"web": 1, "code": 1}, budget=160 / 182, source_column="tags"),
    )
    assert_rows(
        allocation_df.groupBy("source", col("doc_id").between(100, 159)).agg(
            F.sum("taken"), F.max("copies")
        ),
        [
            ("web", False, 800, 1),
            ("web", True, 0, 0),
            ("code", True, 600, 1),
            ("code", False, 200, 1),
        ]
        + [(None, False, 0, 0)],
    )
    with pytest.raises(ValueError, match="more than 3 sets"):
        allocate(docs_df, MixConfig([1], source_column="tags", max_patterns=3))


def test_mix_upsamples_edge_case_rows_as_allocated_without_shuffling_text(spark):
    rows = [(*row, None, "odd") for row in edge_case_rows()] + [
        (99, None, None, "blank")
    ]
    docs_df = snapshot(documents(spark, rows))
    config = MixConfig([1], budget=5.0)
    word_counts = [
        (doc_id, len(re.findall(WORD_PATTERN, text or ""))) for doc_id, text, *_ in rows
    ]
    assert_rows(
        allocate(docs_df, config).select("doc_id", "size", "taken"),
        [(*row, 2 * row[1]) for row in word_counts],
    )
    mixed_df = mix(docs_df, config)
    assert (
        mixed_df.columns == docs_df.columns
        and "Exchange hash" not in get_query_plan(mixed_df)
    )
    assert_rows(mixed_df, documents(spark, rows[:-1] * 2))
    assert mix(docs_df.limit(0), config).isEmpty()
