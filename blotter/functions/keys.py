"""Deterministic keys and checksums, derived from row values so they are stable across runs and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, isnull, length, sha2, xxhash64

from blotter.functions.columns import ColumnOrName, as_column


def composite_key(prefix: ColumnOrName, identifier: ColumnOrName) -> Column:
    """Concatenate two integers without padding: 2016 and 7 give 20167. Null if the result is not a valid bigint."""
    return concat(
        *(as_column(part).cast("string") for part in (prefix, identifier))
    ).try_cast("bigint")


def content_digest(*cols: ColumnOrName) -> Column:
    """Return the SHA-256 of several columns. Values are length-prefixed to keep field boundaries unambiguous."""
    texts = [as_column(col).cast("string") for col in cols]
    length_prefixed = [concat_ws(":", length(text), text) for text in texts]
    return sha2(concat_ws("|", *length_prefixed), 256)


def row_checksum(*cols: ColumnOrName) -> Column:
    """Compute a row checksum. Spark's hash skips nulls, so each value is followed by a null indicator."""
    return xxhash64(*(part for col in cols for part in (col, isnull(col)))).cast(
        "decimal(20)"
    )


def group_checksum(*cols: ColumnOrName) -> Column:
    """Aggregate rows into an order-independent checksum. Checksums are additive across groups."""
    return F.sum(row_checksum(*cols))
