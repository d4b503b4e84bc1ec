"""Approximate nearest neighbour search by Euclidean distance, using multiprobe p-stable LSH and exact reranking.

Vectors and probes are cogrouped by cell, a set of neighbouring buckets. A cell with too many vectors or queries for
one task is split into a grid of bounded blocks, so skew from identical vectors is spread across the cluster without
dropping any. Each pair's distance is computed once, in the first table where the two collide, and each block returns
only its top-k candidates per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    format_string,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.probing import CELL_MASK, HashTables
from blotter.llm.workers import ship_package
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import union_all
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot

_VECTORS_PER_STEP, _LEAST_BLOCK_ROWS = 512, 256
_CELL_KEY = ["table", "cell"]
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "n_compared": pa.int64(),
    }
)

# Takes a hash table index, queries and vectors, and yields the indices of each query's candidates.
_CandidateSelector = Callable[[int, np.ndarray, np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class SearchConfig:
    """LSH index settings. A query probes at most ``probes`` buckets in each of the ``tables`` hash tables.

    The hash count, probe count and bucket width are tuned so that ``sample_size`` queries reach the target ``recall``
    at the lowest cost, estimated from ``sample_rows`` rows. A block holds at most about ``block_values`` vector
    components on each of its query and index sides.
    """

    tables: int = 12
    probes: int = 256
    recall: float = 0.94
    sample_size: int = 128
    sample_rows: int = 512
    block_values: int = 2**20
    seed: int = 0


@dataclass(frozen=True)
class _VectorSpace:
    """The rows and queries that share one vector ``dimension``. ``size`` is the row count."""

    rows: DataFrame
    queries: DataFrame
    dimension: int
    size: int

    def block_rows(self, search: SearchConfig, copies: int) -> int:
        """Return a block size that fits in memory and gives every task a block when each row has ``copies`` copies."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(
            max(search.block_values // self.dimension, 1),
            max(copies * self.size // num_partitions, _LEAST_BLOCK_ROWS),
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with an id and a finite, non-zero ``embedding`` without nulls."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_rows.select(col("vec_id").cast("long"), vector.alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _VECTORS_PER_STEP)
        for batch in batches
        for offset in range(0, len(batch), _VECTORS_PER_STEP)
    )


def _build_index_entries(
    rows: DataFrame, tables: HashTables, materialize: Materializer
) -> DataFrame:
    """Return one entry per row and ``table``, with its ``cell``. Each vector is materialized only once."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            cells = tables.buckets(_to_matrix(batch["vector"])) & CELL_MASK
            offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    index = materialize(
        rows.mapInArrow(assign_cells, f"{rows.schema.toDDL()}, cells array<long>")
    )
    return index.select("vec_id", "vector", posexplode("cells").alias(*_CELL_KEY))


def _build_probes(queries: DataFrame, tables: HashTables) -> DataFrame:
    """Expand each query to one row per ``table`` and ``cell`` that it probes."""

    def expand_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            cells = np.sort(tables.probes(_to_matrix(batch["vector"])) & CELL_MASK)
            query_indices, table_indices, probe_indices = np.nonzero(
                np.diff(cells, prepend=-1)
            )
            probes = batch.take(query_indices).append_column(
                "table", pa.array(table_indices, pa.int32())
            )
            yield probes.append_column(
                "cell", pa.array(cells[query_indices, table_indices, probe_indices])
            )

    return queries.mapInArrow(
        expand_probes, f"{queries.schema.toDDL()}, table int, cell long"
    )


def _rerank(
    probes: pa.Table, entries: pa.Table, selector: _CandidateSelector, count: int
) -> pa.Table:
    """Return the ``count`` nearest candidates per probe in a block. Only each probe's first row carries ``n_compared``."""
    if not len(probes) or not len(entries):
        return _CANDIDATE_SCHEMA.empty_table()
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    queries = _to_matrix(probes["vector"])
    candidates = selector(probes["table"][0].as_py(), queries, vectors)
    results = []
    for query_id, query, indices in zip(
        probes["vec_id"].to_numpy(), queries, candidates
    ):
        indices = indices[ids[indices] != query_id]
        diffs = vectors.take(indices, axis=0)
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        if len(indices) > count:
            within_cutoff = distances <= np.partition(distances, count - 1)[count - 1]
            indices = indices[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((ids[indices], distances))[:count]
        comparison_counts = len(diffs) * (np.arange(len(top_k)) == 0)
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[indices[top_k]],
                distances[top_k],
                comparison_counts,
            )
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_CANDIDATE_SCHEMA)


def _generate_block_candidates(
    probes: DataFrame, entries: DataFrame, selector: _CandidateSelector, count: int
) -> DataFrame:
    """Split each cell into a ``visit_parts`` by ``entry_parts`` grid of blocks, and return every block's candidates."""

    def group_by_block(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        salt = pmod(xxhash64("vec_id"), col(f"{side}_parts")) + 1
        other_salts = explode(sequence(lit(1), col(f"{other_side}_parts")))
        salted = rows.withColumns(
            {f"{side}_part": salt, f"{other_side}_part": other_salts}
        )
        return salted.drop("visit_parts", "entry_parts").groupBy(
            *_CELL_KEY, "visit_part", "entry_part"
        )

    blocks = group_by_block(probes, "visit", "entry").cogroup(
        group_by_block(entries, "entry", "visit")
    )
    return blocks.applyInArrow(
        lambda left, right: _rerank(left, right, selector, count),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )


def _top_k_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` candidates with their ``rank``. Each task prunes the rest before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _probe_buckets(
    space: _VectorSpace,
    tables: HashTables,
    count: int,
    search: SearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Find candidates in the probed buckets, partitioning each cell according to its size."""
    probes = materialize(_build_probes(space.queries, tables))
    entries = _build_index_entries(space.rows, tables, materialize)
    num_parts = ceil(F.count("*") / space.block_rows(search, search.tables))
    probed_cells = probes.groupBy(_CELL_KEY).agg(num_parts.alias("visit_parts"))
    grid = materialize(
        probed_cells.join(
            entries.groupBy(_CELL_KEY).agg(num_parts.alias("entry_parts")), _CELL_KEY
        )
    )
    return _generate_block_candidates(
        join_lookup(probes, grid, _CELL_KEY),
        join_lookup(entries, grid, _CELL_KEY),
        tables.candidates,
        count,
    )


def _brute_force_search(
    space: _VectorSpace, queries: DataFrame, count: int, search: SearchConfig
) -> DataFrame:
    """Compare every query with every row through a single bucket, so the candidates include the true neighbours."""
    block_rows = space.block_rows(search, copies=1)
    part_counts = {
        "visit_parts": queries.count() // block_rows + 1,
        "entry_parts": space.size // block_rows + 1,
    }
    grid = {
        name: lit(value).cast("long")
        for name, value in (dict.fromkeys(_CELL_KEY, 0) | part_counts).items()
    }

    def select_all(
        table_index: int, query_vectors: np.ndarray, vectors: np.ndarray
    ) -> Iterable[np.ndarray]:
        return repeat(np.arange(len(vectors)))

    return _generate_block_candidates(
        queries.withColumns(grid), space.rows.withColumns(grid), select_all, count
    )


def _split_by_dimension(
    embeddings: DataFrame, queries: DataFrame, materialize: Materializer
) -> Iterator[_VectorSpace]:
    """Yield the valid rows and queries, deduplicated by id, for each shared dimension. Always yields at least once."""
    conflict_error = raise_error(
        format_string("The rows with vec_id %d have different vectors.", "vec_id")
    )
    unique_vector = (
        when(F.min("vector") == F.max("vector"), F.min("vector"))
        .otherwise(conflict_error)
        .alias("vector")
    )
    rows, queries = (
        materialize(select_valid_vectors(df).groupBy("vec_id").agg(unique_vector))
        for df in (embeddings, queries)
    )
    length = F.size("vector").alias("dimension")
    row_counts = (
        rows.groupBy(length)
        .count()
        .join(queries.select(length).distinct(), "dimension")
        .collect()
    )
    for dimension, size in sorted(row_counts) or [(1, 0)]:
        yield _VectorSpace(
            rows.filter(length == dimension),
            queries.filter(length == dimension),
            dimension,
            size,
        )


def _fit_tables(
    space: _VectorSpace, count: int, search: SearchConfig, materialize: Materializer
) -> HashTables:
    """Tune several hash table configurations to the target recall and return the one with the lowest estimated cost."""
    # Each hash splits the rows roughly in half, so more rows need more hashes to keep bucket and cell sizes constant.
    cell_hashes = (4 * space.size * space.dimension // search.block_values).bit_length()
    candidate_tables = [
        HashTables.draw(
            space.dimension,
            search.tables,
            num_hashes,
            cell_hashes,
            num_probes,
            search.seed,
        )
        for num_hashes in (
            max(space.size.bit_length() + delta, 1) for delta in (6, 2, -2)
        )
        for num_probes in (max(search.probes // divisor, 1) for divisor in (1, 4, 16))
    ]
    random_order = xxhash64("vec_id", lit(search.seed))
    query_sample = materialize(
        space.queries.orderBy(random_order).limit(search.sample_size)
    )
    ground_truth = materialize(
        _top_k_candidates(
            _brute_force_search(space, query_sample, count, search), count
        )
    )
    neighbours = join_lookup(space.rows, ground_truth, "vec_id").toArrow()
    if not len(neighbours):
        return candidate_tables[-1]
    sorted_queries = query_sample.toArrow().sort_by("vec_id")
    row_sample = space.rows.orderBy(random_order).limit(search.sample_rows).toArrow()
    query_indices = np.searchsorted(
        sorted_queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    queries, neighbour_vectors, sample_vectors = (
        _to_matrix(rows["vector"]) for rows in (sorted_queries, neighbours, row_sample)
    )
    tuned_tables = (
        tables.tuned(queries, query_indices, neighbour_vectors, search.recall)
        for tables in candidate_tables
    )
    return min(
        tuned_tables,
        key=lambda tables: tables.work(queries, sample_vectors, space.size),
    )


def _find_candidates(
    space: _VectorSpace, count: int, search: SearchConfig, materialize: Materializer
) -> DataFrame:
    """Find candidates with LSH, falling back to brute force for queries with fewer than ``count`` candidates."""
    candidates = materialize(
        _probe_buckets(
            space,
            _fit_tables(space, count, search, materialize),
            count,
            search,
            materialize,
        )
    )
    complete_queries = (
        candidates.groupBy("query_id").count().filter(col("count") >= count)
    )
    fallback_queries = materialize(
        space.queries.join(
            complete_queries, col("vec_id") == col("query_id"), "left_anti"
        )
    )
    if fallback_queries.isEmpty():
        return candidates
    return candidates.join(complete_queries, "query_id", "left_semi").unionByName(
        materialize(_brute_force_search(space, fallback_queries, count, search))
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each query's ``count`` approximate nearest neighbours. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` (the exact distance in double precision) and
    ``n_compared`` (the query's candidate count). Every row is indexed. Queries whose probes find too few candidates
    fall back to a brute-force search.

    Rows with the query's own id or a different dimension are never candidates, and ties are broken by the lower id.
    Rows with a null id are skipped, as are vectors that are null, empty, all zero, or contain null or non-finite values.
    Duplicate rows are deduplicated, but conflicting vectors for one id raise an error. Empty input produces empty
    output. Other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    with passing_snapshots(embeddings.sparkSession) as materialize:
        candidates = union_all(
            _find_candidates(space, count, search, materialize)
            for space in _split_by_dimension(embeddings, queries, materialize)
        )
        comparison_counts = candidates.groupBy("query_id").agg(
            F.sum("n_compared").alias("n_compared")
        )
        return snapshot(
            _top_k_candidates(candidates, count).join(comparison_counts, "query_id")
        )


def measure_recall(
    embeddings: DataFrame, queries: DataFrame, results: DataFrame, count: int = 10
) -> float:
    """Return the fraction of the queries' true neighbours, computed by brute force, that appear in ``results``."""
    ship_package(embeddings.sparkSession)
    with passing_snapshots(embeddings.sparkSession) as materialize:
        scans = (
            _brute_force_search(space, space.queries, count, SearchConfig())
            for space in _split_by_dimension(embeddings, queries, materialize)
        )
        ground_truth = materialize(_top_k_candidates(union_all(scans), count))
        missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti")
        return 1 - missed.count() / max(ground_truth.count(), 1)
