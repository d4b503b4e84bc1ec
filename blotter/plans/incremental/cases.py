"""Stored case records, the only state an incremental merge needs from earlier deliveries.

Case records are aggregated with ``min`` and ``sum``, so each delivery simply appends to a table bucketed by id. That
history is joined bucket by bucket against a hash table of the delivery's ids, so it is neither shuffled nor sorted.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from blotter.operators.incidents import (
    CASE_KEY,
    build_case_batch,
    combine_cases,
    revise_cases,
)
from blotter.operators.reshape import create_empty_df
from blotter.sources.buckets import Batch
from blotter.sources.filesystem import Location
from blotter.sources.store import Transaction

CombineFn = Callable[[DataFrame], DataFrame]

# Compaction threshold, which caps the number of files per bucket.
MAX_BATCHES = 16

# Hash tables cannot spill, so a batch with more bytes per bucket than this uses a sort-merge join. The bucket count
# grows with the history, so only a batch of about half the history's size or more reaches the limit.
HASH_JOIN_LIMIT_BYTES = 64 * 2**20


def accumulate(
    transaction: Transaction,
    table: str,
    batch: DataFrame | Batch,
    key: Sequence[str],
    combine_fn: CombineFn,
) -> tuple[DataFrame | None, DataFrame]:
    """Append a batch to a bucketed table. Return the existing rows (``None`` for a new table) and the stored batch.

    If the table has reached ``MAX_BATCHES``, each bucket is first compacted with ``combine_fn``. If the table or the
    batch needs at least twice the current bucket count, the table is compacted and rebucketed. The history is
    therefore shuffled only once each time the bucket count doubles.
    """
    batch = Batch.of(batch)
    if table in transaction:
        buckets = transaction.files(table).buckets
        required_buckets = max(transaction.buckets_needed(table), batch.buckets_needed)
        needs_rebucketing = required_buckets >= 2 * buckets.count
        if needs_rebucketing or buckets.batches >= MAX_BATCHES:
            compacted = combine_fn(transaction.read(table))
            transaction.accumulate(
                table,
                Batch(
                    lambda num_buckets: compacted,
                    required_buckets if needs_rebucketing else 0,
                ),
                key,
                afresh=True,
            )
    existing = transaction.read(table) if table in transaction else None
    return existing, transaction.accumulate(table, batch, key)


def accumulate_batch(
    transaction: Transaction,
    table: str,
    batch: DataFrame | Batch,
    key: Sequence[str],
    combine_fn: CombineFn,
) -> tuple[DataFrame, DataFrame]:
    """Append a batch like ``accumulate``, but filter the returned existing rows to the keys in the batch."""
    existing, appended = accumulate(transaction, table, batch, key, combine_fn)
    if existing is None:
        return create_empty_df(appended.sparkSession, appended.schema), appended
    # Keys are evenly distributed, so a small sample is enough to estimate the bucket size.
    bucket_sizes = [
        Location.from_uri(appended.sparkSession, uri).file_bytes()
        for uri in appended.inputFiles()[:8]
    ]
    join_strategy = (
        "shuffle_hash"
        if max(bucket_sizes, default=0) <= HASH_JOIN_LIMIT_BYTES
        else "merge"
    )
    return existing.join(appended.hint(join_strategy), list(key), "left_semi"), appended


def merge_cases(
    transaction: Transaction, table: str, rows: DataFrame, forces: Sequence[str]
) -> DataFrame:
    """Merge delivered rows into the case table and return the affected cases, with their prior state in ``before``."""
    combine_fn = partial(combine_cases, outcome_forces=forces)
    existing, incoming = accumulate_batch(
        transaction, table, build_case_batch(rows, forces), CASE_KEY, combine_fn
    )
    return revise_cases(combine_fn(existing), incoming)
