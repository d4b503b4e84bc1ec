"""Compact encodings for incident ids, which account for most of the bytes that a load shuffles and stores.

The encodings are lossless for any string. DataFrames without the id columns pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructType

ID, SOURCE_ID = "crime_id", "source_id"

# True where the source id was omitted because it equals the incident id.
_SOURCE_IS_ID = "source_is_crime_id"

# The first byte of a packed id identifies the encoding of the remaining bytes.
_PLAIN, _HEX = b"\x00", b"\x01"


def _has_string_columns(schema: StructType, *columns: str) -> bool:
    return all(
        name in schema.names and schema[name].dataType == StringType()
        for name in columns
    )


def compact_source_id(df: DataFrame) -> DataFrame:
    """Replace ``source_id`` with null and set a flag where it equals ``crime_id``."""
    if not _has_string_columns(df.schema, ID, SOURCE_ID):
        return df
    is_redundant = col(SOURCE_ID) == col(ID)
    return df.withColumns(
        {
            _SOURCE_IS_ID: is_redundant,
            SOURCE_ID: when(is_redundant, None).otherwise(col(SOURCE_ID)),
        }
    )


def restore_source_id(df: DataFrame) -> DataFrame:
    """Restore the ``source_id`` values removed by ``compact_source_id``."""
    if _SOURCE_IS_ID not in df.columns or not _has_string_columns(
        df.schema, ID, SOURCE_ID
    ):
        return df
    source_id = when(col(_SOURCE_IS_ID), col(ID)).otherwise(col(SOURCE_ID))
    return df.withColumn(SOURCE_ID, source_id).drop(_SOURCE_IS_ID)


def pack_ids(df: DataFrame) -> DataFrame:
    """Encode ``crime_id`` as binary for a shuffle. Packed ids are equal if and only if the original strings are.

    Hexadecimal ids shrink to half their size, a saving that shuffle compression does not achieve.
    """
    if not _has_string_columns(df.schema, ID):
        return df
    id_text, id_bytes = col(ID), unhex(ID)
    packed_hex = concat(lit(_HEX), id_bytes)
    packed_plain = concat(lit(_PLAIN), id_text.cast("binary"))
    return compact_source_id(df).withColumn(
        ID, when(lower(F.hex(id_bytes)) == id_text, packed_hex).otherwise(packed_plain)
    )


def unpacked_id() -> Column:
    """Decode a ``crime_id`` packed by ``pack_ids`` to its original string."""
    encoding = substring(ID, 1, 1)
    payload = substr(ID, lit(2))
    return when(encoding == lit(_HEX), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Restore the id columns encoded by ``pack_ids``."""
    if (ID, "binary") not in df.dtypes:
        return df
    return restore_source_id(df.withColumn(ID, unpacked_id()))


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` into evenly sized partitions, packing the ids for the shuffle."""
    return unpack_ids(pack_ids(df).hint("rebalance", *columns))


def get_compression_options(schema: StructType) -> dict[str, str]:
    """Return the Parquet options for a schema. Zstandard halves hexadecimal ids, which Snappy does not compress."""
    return {"compression": "zstd"} if ID in schema.names else {}


def get_compacted_schema(schema: StructType) -> StructType:
    """Return the read schema required by ``restore_source_id``. Files without the flag column are read unchanged."""
    return (
        StructType(list(schema)).add(_SOURCE_IS_ID, "boolean")
        if _has_string_columns(schema, ID, SOURCE_ID)
        else schema
    )
