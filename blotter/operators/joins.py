"""Join large tables to lookup tables, broadcasting the lookup only when it is small enough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from blotter.operators.ids import pack_ids, unpack_ids
from blotter.sources.filesystem import Location

# A lookup is broadcast only if its input files are within both limits.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_FILES = 256

# The Bloom filter uses one 64-bit word per few keys, up to this limit. Extra keys only raise the false positive rate.
SIEVE_LIMIT_WORDS = 2**21
_KEYS_PER_WORD = 4

# The low bits of a key's hash select four bits within a word, and the high bits select the word.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12, 18)
)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a DataFrame's input files are small enough to broadcast. False if it is not file-backed."""
    files = lookup.inputFiles()
    if not 0 < len(files) <= BROADCAST_LIMIT_FILES:
        return False
    return (
        sum(Location.from_uri(lookup.sparkSession, uri).file_bytes() for uri in files)
        <= BROADCAST_LIMIT_BYTES
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup, broadcasting it if it fits. Its size must be bounded by that of its input files.

    If the lookup is itself a join, Spark estimates its size as the product of its inputs and would shuffle
    ``rows`` on a skewed key before discovering that it is small, so file sizes are checked instead.
    Above the limit this is a regular shuffle join, and AQE splits the skewed partitions.
    """
    condition = on if isinstance(on, (str, Column)) else list(on)
    return rows.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup, condition, how
    )


def _needs_bloom_filter(lookup: DataFrame) -> bool:
    return bool(lookup.inputFiles()) and not fits_broadcast(lookup)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a broadcast Bloom filter of ``keys``."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, SIEVE_LIMIT_WORDS)
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumn(
            "_word", shiftrightunsigned("_hash", 24) % num_words
        )

    bloom_filter = (
        with_hash_columns(keys)
        .groupBy("_word")
        .agg(bit_or(expr(_KEY_BITS)).alias("_bits"))
    )
    joined = with_hash_columns(rows).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr(f"(~coalesce(_bits, 0L) & ({_KEY_BITS})) = 0")
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter rows against stored ``keys`` without shuffling them. Follow with an exact join to remove false positives."""
    return (
        _split_by_bloom_filter(rows, keys, on)[0]
        if _needs_bloom_filter(keys)
        else join_lookup(rows, keys, on, "left_semi")
    )


def join_sparse(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join to a stored lookup that matches only some of the rows.

    If the lookup is too large to broadcast, only the rows that pass its Bloom filter are shuffled for the join. The rest
    bypass the shuffle. Both DataFrames are read more than once.
    """
    if not _needs_bloom_filter(lookup):
        return join_lookup(rows, lookup, on, how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, on)
    joined = unpack_ids(pack_ids(candidates).join(pack_ids(lookup), list(on), how))
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
