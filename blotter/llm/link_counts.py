"""Count links between token id pairs across a corpus, using an external merge sort over shared scratch storage.

1. *Spill.* The links in a block of documents are aggregated into (pair, document, frequency) records, partitioned
   by the low bits of the B id, sorted by B id first, and written as zstd-compressed runs. Each run has two frames:
   ``pairs`` holds the total for each pair, and ``postings`` breaks those totals down by document.
2. *Merge.* A k-way heap merge with bounded fan-in combines the runs of each radix and sums each pair's totals. Pairs
   with the same B id are contiguous, so their maximum count is known as soon as the next id appears.
3. *Aggregate.* The global counts are joined back to each run's postings and summed per document.

The merge reads only the first frame of each run, so a pair that occurs in every document costs just one entry per
run, and postings are never shuffled.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.columns import unique_column_name
from blotter.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    chunk_batches,
    flatten_binary_array,
    run_starts,
    ship_package,
)
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import passing_snapshots, snapshot

# Read as a little-endian int64, a link has its B id in the high 32 bits, so links sort by B id first.
_PAIR_TYPE, _ID_BITS = "<i8", 32

_RUN_SCHEMA = pa.schema(
    {
        "radix": pa.int64(),
        "run": pa.int64(),
        "pairs": pa.binary(),
        "postings": pa.binary(),
    }
)
_MERGED_RUN_SCHEMA = _RUN_SCHEMA.remove(_RUN_SCHEMA.get_field_index("postings"))


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: each block of ``block_links`` links yields one run per radix, merged about ``fan_in`` at a time.

    These settings bound task memory and do not affect the counts.
    """

    block_links: int = 2**19
    radix_bits: int = 5
    fan_in: int = 128


@dataclass(frozen=True)
class LinkCounts:
    """Link counts per id pair and per document.

    ``pairs`` has ``a_id``, ``b_id``, ``count`` and ``is_best``, which flags the most frequent pairs for each B id.
    ``documents`` has each row's ``n_links``, ``n_best`` (its links that are best pairs) and ``count_sum`` (the sum
    of its links' corpus-wide counts).
    """

    pairs: DataFrame
    documents: DataFrame


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(columns, dtype=np.int64).tobytes(), level=1)


def _unpack(frame: bytes, num_columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), np.int64).reshape(num_columns, -1)


def _build_runs(
    row_ids: np.ndarray, links: pa.Array, radix_bits: int
) -> Iterator[dict]:
    """Yield the sorted runs for one block. Each pair is stored with its total and its number of postings."""
    pairs, offsets = flatten_binary_array(links, _PAIR_TYPE)
    encoded = pa.array(pairs).dictionary_encode()
    unique_pairs = encoded.dictionary.to_numpy()
    radices = (unique_pairs >> _ID_BITS) % 2**radix_bits
    sort_order = np.lexsort((unique_pairs, radices))
    row_indices = np.repeat(np.arange(len(row_ids)), np.diff(offsets))
    records, frequencies = np.unique(
        np.argsort(sort_order)[encoded.indices.to_numpy()] * len(row_ids) + row_indices,
        return_counts=True,
    )
    ranks, row_indices = np.divmod(records, len(row_ids))
    pairs = unique_pairs[sort_order][ranks]
    radices = radices[sort_order][ranks]
    for start, end in pairwise([*run_starts(radices), len(records)]):
        pair_starts = run_starts(pairs[start:end])
        totals = np.add.reduceat(frequencies[start:end], pair_starts)
        yield {
            "radix": radices[start],
            "run": row_ids[0],
            "pairs": _pack(
                pairs[start + pair_starts],
                totals,
                np.diff(pair_starts, append=end - start),
            ),
            "postings": _pack(row_ids[row_indices[start:end]], frequencies[start:end]),
        }


def merge_runs(
    runs: Iterable[Iterable[tuple[int, int]]],
) -> Iterator[tuple[int, int, bool]]:
    """Merge sorted (pair, total) runs, yielding each pair, its count, and whether that is the maximum for its B id."""
    merged = groupby(heapq.merge(*runs), itemgetter(0))
    pair_counts = ((pair, sum(map(itemgetter(1), entries))) for pair, entries in merged)
    for _, entries in groupby(pair_counts, lambda entry: entry[0] >> _ID_BITS):
        group = list(entries)
        max_count = max(map(itemgetter(1), group))
        yield from ((pair, count, count == max_count) for pair, count in group)


def _merge_group(runs: pa.Table) -> pa.Table:
    entries = merge_runs(
        zip(*_unpack(frame, 3)[:2].tolist()) for frame in runs["pairs"].to_pylist()
    )
    run = {
        "radix": runs["radix"][0].as_py(),
        "run": min(runs["run"].to_pylist()),
        "pairs": _pack(*zip(*entries)),
    }
    return pa.Table.from_pylist([run], _MERGED_RUN_SCHEMA)


def _multipass_merge(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge down to one run per radix, using as many passes as ``fan_in`` requires."""
    remaining_runs = runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 1
    merged = runs.drop("postings")
    while True:
        remaining_runs = math.ceil(remaining_runs / fan_in)
        groups = merged.withColumn(
            "merge", pmod(xxhash64("run", lit(remaining_runs)), remaining_runs)
        ).groupBy("radix", "merge")
        merged = groups.applyInArrow(
            _merge_group, from_arrow_schema(_MERGED_RUN_SCHEMA)
        )
        if remaining_runs == 1:
            return merged


def _compute_contributions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "postings"):
        records = []
        for run in chunk.to_pylist():
            (pairs, _, posting_counts), (row_ids, frequencies) = _unpack(
                run["pairs"], 3
            ), _unpack(run["postings"], 2)
            merged_pairs, counts, is_best = _unpack(run["counted"], 3)
            indices = np.repeat(np.searchsorted(merged_pairs, pairs), posting_counts)
            records.append(
                (
                    row_ids,
                    frequencies,
                    frequencies * is_best[indices],
                    frequencies * counts[indices],
                )
            )
        row_ids, *metrics = map(np.concatenate, zip(*records))
        encoded = pa.array(row_ids).dictionary_encode()
        sums = np.zeros((len(metrics), len(encoded.dictionary)), np.int64)
        for total, metric in zip(sums, metrics):
            np.add.at(total, encoded.indices.to_numpy(), metric)
        yield pa.record_batch(
            [encoded.dictionary, *sums], ["row", "n_links", "n_best", "count_sum"]
        )


def _unpack_pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in batch["counted"].to_pylist():
            pairs, counts, is_best = _unpack(frame, 3)
            b_ids, a_ids = np.divmod(pairs, 2**_ID_BITS)
            yield pa.record_batch(
                [a_ids, b_ids, counts, is_best == 1],
                ["a_id", "b_id", "count", "is_best"],
            )


def count_links(aligned: DataFrame, config: SpillConfig = SpillConfig()) -> LinkCounts:
    """Count the ``links`` from ``align_tokens`` across all rows, and measure how common each row's links are.

    The best pairs map vocabulary B onto A. A document with few best links is one on which the tokenizers disagree
    in unusual ways. One token of each link is a suffix of the other, so the vocabularies bound the number of pairs.

    All pairs tied for the highest count of their B id are marked best. Rows with null or empty links get zeros.
    Duplicate rows are counted and retained, and empty input produces empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    if config.fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    ship_package(aligned.sparkSession)
    row_id_col = unique_column_name(aligned, "row")
    metric_cols = ("n_links", "n_best", "count_sum")

    def spill_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunk_batches(
            batches, "links", config.block_links * np.dtype(_PAIR_TYPE).itemsize
        ):
            runs = _build_runs(
                block[row_id_col].to_numpy(), block["links"], config.radix_bits
            )
            yield pa.RecordBatch.from_pylist(list(runs), _RUN_SCHEMA)

    with passing_snapshots(aligned.sparkSession) as materialize:
        # Ids may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
        rows = materialize(
            aligned.withColumn(row_id_col, monotonically_increasing_id()),
            **LARGE_ROW_WRITE_OPTIONS
        )
        linked = rows.select(row_id_col, "links").where(length("links") > 0)
        runs = materialize(
            linked.mapInArrow(spill_runs, from_arrow_schema(_RUN_SCHEMA)),
            **LARGE_ROW_WRITE_OPTIONS | {"compression": "none"}
        )
        pair_counts = materialize(
            _multipass_merge(runs, config.fan_in).selectExpr(
                "radix", "pairs AS counted"
            )
        )

        partial_sums = join_lookup(runs, pair_counts, "radix").mapInArrow(
            _compute_contributions,
            "row long, n_links long, n_best long, count_sum long",
        )
        sums = partial_sums.groupBy(col("row").alias(row_id_col)).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        documents = (
            rows.drop("links", *metric_cols)
            .join(sums, row_id_col, "left")
            .drop(row_id_col)
        )
        return LinkCounts(
            snapshot(
                pair_counts.mapInArrow(
                    _unpack_pair_counts,
                    "a_id long, b_id long, count long, is_best boolean",
                )
            ),
            snapshot(
                documents.withColumns(
                    {name: coalesce(name, lit(0)) for name in metric_cols}
                )
            ),
        )
