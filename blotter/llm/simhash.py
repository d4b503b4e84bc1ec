"""Group near-duplicates by SimHash fingerprint, using covering LSH to avoid false negatives.

See Pagh, "Locality-sensitive hashing without false negatives" (2016). Each bit position is assigned a non-zero vector
of ``radius + 1`` bits. Each non-zero vector ``v`` of that size defines a mask: the positions whose vector has an
odd dot product with ``v``. For any ``radius`` vectors, some ``v`` has an even dot product with all of them, so two
fingerprints within Hamming distance ``radius`` are equal under at least one mask.
"""

import random
from collections.abc import Iterable, Iterator
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from blotter.llm.columns import document_id, select_id_and_text, sanitise_text
from blotter.llm.components import UnionFind, connected_components
from blotter.llm.workers import chunk_batches, ship_package
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot

BITS = 64
HASH_SEED = 42
MAX_RADIUS = 6

_SHINGLES_PER_VOTE = 2**15


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its word shingles' XXH64 hashes, after ASCII lowercasing."""
    words = text.lower().split()
    width = min(shingle_size, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_VOTE):
        hash_batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_VOTE, num_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (to distinguish rows sharing an id) and a signed 64-bit ``fingerprint``."""
    ship_package(documents.sparkSession)

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = chunk["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            fingerprints = pa.array(
                [fingerprint(text, shingle_size) for text in texts], pa.int64()
            )
            yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that all include ``fixed_bits``, such that any ``radius`` other bits are excluded by some mask."""
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    assignments = list(
        zip(free_bits, cycle(random.Random(fixed_bits).sample(vectors, len(vectors))))
    )
    return [
        fixed_bits
        | sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _find_collision_buckets(
    distinct_df: DataFrame, radius: int, skew_threshold: int, materialize: Materializer
) -> DataFrame:
    """Return the ``members`` of every LSH bucket with more than one fingerprint.

    Buckets larger than ``skew_threshold`` are split with a second set of covering masks over the unmasked bits. For
    a radius up to 4, at most 17 bits then remain unmasked, which bounds bucket size regardless of data skew.
    """
    coarse_masks = covering_masks(radius)
    masks = coarse_masks + [
        fine_mask for mask in coarse_masks for fine_mask in covering_masks(radius, mask)
    ]
    mask_array = expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )
    bucket_key = col("fingerprint").bitwiseAND(mask_array[col("table")])

    def assign_buckets(df: DataFrame, table_ids) -> DataFrame:
        return df.select("fingerprint", explode(table_ids).alias("table")).withColumn(
            "key", bucket_key
        )

    bucketed_df = assign_buckets(
        distinct_df, sequence(lit(0), lit(len(coarse_masks) - 1))
    )
    skewed_buckets_df = materialize(
        bucketed_df.groupBy("table", "key")
        .count()
        .filter(col("count") > skew_threshold)
    )
    first_fine_id = (col("table") + 1) * len(coarse_masks)
    fine_table_ids = sequence(first_fine_id, first_fine_id + len(coarse_masks) - 1)
    table_ids = when(col("count").isNull(), array("table")).otherwise(fine_table_ids)
    bucketed_df = assign_buckets(
        join_lookup(bucketed_df, skewed_buckets_df, ["table", "key"], "left"), table_ids
    )
    collisions_df = bucketed_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("table", "key"))
    ).filter("size > 1")
    return (
        collisions_df.groupBy("table", "key")
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )


def _build_spanning_edges(buckets_df: DataFrame, radius: int) -> DataFrame:
    """Build edges that preserve the connectivity of same-bucket pairs within ``radius``, at most one per member."""

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            nodes, node_ids = np.unique(values, return_inverse=True)
            union_find = UnionFind(len(nodes))
            indices = np.arange(len(values))
            for offset in count(1):
                indices = indices[indices + offset < bucket_ends[indices]]
                if not len(indices):
                    break
                matches = indices[
                    np.bitwise_count(
                        (values[indices] ^ values[indices + offset]).view(np.uint64)
                    )
                    <= radius
                ]
                union_find.link(node_ids[matches], node_ids[matches + offset])
            parents = nodes[union_find.roots(np.arange(len(nodes)))]
            yield pa.record_batch(
                {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
            )

    return buckets_df.mapInArrow(build_edges, "node long, parent long")


def group_fingerprints(
    df: DataFrame, radius: int = 4, skew_threshold: int = 1024
) -> DataFrame:
    """Add each group's ``component_size`` and ``leader`` (lowest-id row) to the output of ``compute_fingerprints``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The number of tables doubles with each bit, so the radius must be 0 to {MAX_RADIUS}."
        )
    ship_package(df.sparkSession)
    with passing_snapshots(df.sparkSession) as materialize:
        df = materialize(df)
        row_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
        distinct_df = materialize(
            df.groupBy("fingerprint").agg(
                F.min(row_key).alias("first"), F.count("*").alias("copies")
            )
        )
        components_df = connected_components(
            _build_spanning_edges(
                _find_collision_buckets(
                    distinct_df, radius, skew_threshold, materialize
                ),
                radius,
            ),
            materialize,
        )

        with_root_df = distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        with_root_df = with_root_df.withColumn(
            "root", coalesce("parent", "fingerprint")
        )
        groups_df = with_root_df.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("component_size")
        )
        # Both joins read materialized inputs; otherwise AQE cannot split the skewed partition of a very large group.
        members_df = materialize(
            with_root_df.select("fingerprint", "root")
            .join(materialize(groups_df), "root")
            .drop("root")
        )
        return snapshot(df.join(members_df, "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Find connected components of documents whose fingerprints are within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the lowest id in the component) and
    ``component_size``. Fingerprints are deduplicated before the search.

    A text with fewer than ``shingle_size`` words forms one shingle. Null or blank texts have fingerprint 0 and are
    matched normally. Long texts are not truncated, and tied bits resolve to 0. Every row gets a result, even if its
    ``doc_id`` is null or duplicated; a group with only null ids has a null ``component_id``. Empty input returns an
    empty result. Other columns are ignored.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_size), radius
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the lowest ``doc_id``, nulls last. Ties on both id and text are broken arbitrarily.
    """
    grouped_df = group_fingerprints(
        compute_fingerprints(documents, shingle_size), radius
    )
    is_leader = expr("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
    id_key = coalesce(document_id(), lit(2**63 - 1)).alias("id_key")
    join_keys = ["id_key", "text_hash"]
    leaders_df = grouped_df.filter(is_leader).select(id_key, "text_hash").distinct()
    keyed_df = documents.select(
        id_key,
        xxhash64(sanitise_text()).alias("text_hash"),
        struct("*").alias("document"),
    )
    # The window and the join share one shuffle, and each task deduplicates map-side before it.
    deduped_df = keyed_df.withColumn(
        "copy", row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
    ).filter("copy = 1")
    return deduped_df.join(leaders_df, join_keys, "left_semi").select("document.*")
