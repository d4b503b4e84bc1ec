"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blotter.llm.columns import WORD_PATTERN
from blotter.llm.components import UnionFind, connected_components
from blotter.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from blotter.sources.scratch import snapshot
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.support import assert_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def reference_groups(fingerprints: list[int]) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    return reference_components(
        len(fingerprints),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    coarse_masks = covering_masks(radius)
    for fixed_mask in (0, coarse_masks[-1]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            list(map(sum, combinations(free_bits, radius))), np.uint64
        )
        assert np.any(
            [
                differences & np.uint64(mask) == 0
                for mask in covering_masks(radius, fixed_mask)
            ],
            axis=0,
        ).all()
    assert (
        min(
            fine_mask.bit_count()
            for mask in coarse_masks
            for fine_mask in covering_masks(radius, mask)
        )
        >= 64 - 17
    )


def test_local_and_distributed_connected_components_match_reference(spark):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(150, 199))]
    edges += [rng.sample(range(40, 150), 2) for _ in range(70)]
    expected = reference_components(200, edges)
    union_find = UnionFind(200)
    union_find.link(*np.array(edges).T)
    assert union_find.roots(np.arange(200)).tolist() == expected
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert_rows(
        connected_components(edges_df, snapshot),
        [(node, root) for node, root in enumerate(expected) if node != root],
    )


@pytest.mark.parametrize("crowded_size", [3, 1024])
def test_grouping_matches_reference_for_dense_clusters_and_transitive_chains(
    spark, crowded_size
):
    rng = random.Random(1)

    def flip_bits(value: int, distance: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centre = rng.getrandbits(64)
    fingerprints = (
        [centre] * 100
        + [flip_bits(centre, rng.randrange(1, 7)) for _ in range(200)]
        + [2**64 - 1]
    )
    for _ in range(200):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([4, 4, 4, 5])))
    rng.shuffle(fingerprints)
    rows = [
        (doc_id, 0, value)
        for doc_id, value in enumerate(
            np.array(fingerprints, np.uint64).view(np.int64).tolist()
        )
    ]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, text_hash long, fingerprint long"
    )
    grouped_df = group_fingerprints(fingerprints_df, 4, crowded_size)
    expected = reference_groups(fingerprints)
    assert_rows(
        grouped_df.select("doc_id", "leader.doc_id", "component_size"),
        [(doc_id, root, expected.count(root)) for doc_id, root in enumerate(expected)],
    )


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case and near-duplicate rows sorted by ID, their fingerprints, and each row's group root index."""
    near_duplicates = [
        (50 + i, random_text(9, 1500).title() + " edited" * i) for i in range(4)
    ]
    rows = sorted(
        edge_case_rows() + near_duplicates,
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return rows, fingerprints, reference_groups(fingerprints)


def test_document_fingerprints_and_groups_match_reference(spark, corpus):
    rows, fingerprints, roots = corpus
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0], roots.count(root))
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)
    assert sum(row[2] == 50 for row in expected) == 4


def test_deduplication_keeps_one_complete_row_per_group(spark, corpus):
    rows, _, roots = corpus
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_rows(deduplicated_df, documents(spark, [rows[root] for root in set(roots)]))
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
