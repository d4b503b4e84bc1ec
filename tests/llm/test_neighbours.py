"""Test multiprobe LSH nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
from pyspark.sql.functions import avg
from pytest import approx, raises

from blotter.llm.neighbours import SearchConfig, measure_recall, nearest_neighbours
from blotter.llm.probing import CELL_MASK, HashTables, perturbation_sets
from blotter.sources.scratch import snapshot
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<float>"


def test_perturbation_sets_are_complete_unique_and_ordered_nearest_first():
    perturbations = [
        tuple(np.flatnonzero(row)) for row in perturbation_sets(hashes=3, count=100)
    ]
    combinations = product(
        *([(), (boundary,), (5 - boundary,)] for boundary in range(3))
    )
    assert sorted(perturbations) == sorted(
        tuple(sorted(sum(combination, ()))) for combination in combinations
    )
    assert perturbations[:5] == [(), (0,), (1,), (0, 1), (2,)]


def test_earlier_probes_find_more_neighbours_and_probes_span_few_cells():
    rng = np.random.default_rng(0)
    tables = HashTables.draw(8, tables=4, hashes=6, cell_hashes=1, probes=32, seed=0)
    queries = rng.normal(size=(3000, 8))
    probes = tables.probes(queries)
    hits = (
        probes
        == tables.buckets(queries + rng.normal(0, 0.08, queries.shape))[:, :, None]
    )
    hits_per_quartile = hits.sum(axis=(0, 1)).reshape(4, -1).sum(axis=1)
    assert all(np.diff(hits_per_quartile) < 0) and hits_per_quartile[-1] > 0
    assert max(len(set(query_probes & CELL_MASK)) for query_probes in probes[:, 0]) <= 3


def test_candidate_pairs_are_deduplicated_across_hash_tables():
    rng = np.random.default_rng(2)
    tables = HashTables.draw(4, tables=6, hashes=3, cell_hashes=1, probes=8, seed=0)
    queries = rng.normal(0, 0.5, (300, 4))
    vectors = rng.normal(0, 0.5, (400, 4))
    candidates_per_table = [
        tables.candidates(table, queries, vectors) for table in range(6)
    ]
    collisions = (
        tables.probes(queries)[:, None] == tables.buckets(vectors)[:, :, None]
    ).sum(axis=(2, 3))
    assert collisions.min() == 0 and collisions.max() > 1
    for query_collisions, *candidate_indices in zip(
        collisions, *candidates_per_table, strict=True
    ):
        assert (
            sorted(np.concatenate(candidate_indices))
            == np.flatnonzero(query_collisions).tolist()
        )


def test_compared_fraction_decreases_with_dataset_size_at_same_recall(spark):
    def measure_compared_fraction(n_vectors: int) -> float:
        vectors = np.random.default_rng(n_vectors).normal(size=(n_vectors, 12)).tolist()
        vectors_df = snapshot(spark.createDataFrame(list(enumerate(vectors)), SCHEMA))
        queries_df = vectors_df.where("vec_id < 500")
        neighbours_df = nearest_neighbours(vectors_df, queries_df)
        assert measure_recall(vectors_df, queries_df, neighbours_df) >= 0.9
        return neighbours_df.agg(avg("n_compared")).first()[0] / n_vectors

    assert 2 * measure_compared_fraction(20_000) < measure_compared_fraction(1000) < 0.6


def test_recall_stays_high_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(30, 12))[rng.integers(30, size=1500)]
        + rng.normal(0, 0.4, (1500, 12))
    ).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries_df = vectors_df.where("vec_id % 25 = 0")
    neighbours_df = nearest_neighbours(
        vectors_df,
        queries_df,
        search=SearchConfig(tables=4, probes=24, block_values=12 * 300),
    )
    by_query = neighbours_df.toPandas().sort_values("rank").groupby("query_id")

    hits = 0
    for query_id, neighbours in by_query:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        assert neighbours["rank"].tolist() == list(range(1, 11))
        assert neighbours.score.tolist() == approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        assert (
            neighbours.vec_id.tolist()
            == neighbours.sort_values(["score", "vec_id"]).vec_id.tolist()
        )
        hits += len(
            set(neighbours.vec_id) & set(np.argsort(distances, kind="stable")[:10])
        )
    assert by_query.get_group(0).vec_id.tolist() == list(range(3, 33, 3))
    assert len(by_query) == 60 and hits / 600 >= 0.9
    assert measure_recall(vectors_df, queries_df, neighbours_df) == approx(hits / 600)


def test_invalid_vectors_are_ignored_and_outlier_query_gets_all_candidates(spark):
    valid_rows = [
        (0, [3.0, 0.0]),
        (1, [0.0, 4.0]),
        (1, [0.0, 4.0]),
        (2, [0.0, -4.0]),
        (3, [3.0, 2.0**40]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [3.0, 0.0])], SCHEMA
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "vector", "bucket", "cell", "rank", "query_id"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2)")
    )
    expected = [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, 2.0**40)]
    expected += [(3, 1, 1, 2.0**40 - 4), (3, 2, 0, 2.0**40), (3, 3, 2, 2.0**40 + 4)]
    assert_rows(neighbours_df, [(*row, 3) for row in expected])
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors_df = spark.createDataFrame(
        list(enumerate([[1.0], [3.0], [4.0], [1.0, 1.0], [4.0, 5.0]])), SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (0, 3)"), count=1
    )
    assert_rows(neighbours_df.drop("n_compared"), [(0, 1, 1, 2.0), (3, 1, 4, 5.0)])


def test_duplicate_id_with_different_vectors_raises(spark):
    vectors_df = spark.createDataFrame([(7, [1.0]), (7, [2.0])], SCHEMA)
    with raises(Exception, match="vec_id 7 have different vectors"):
        nearest_neighbours(vectors_df, vectors_df)
