"""Read Parquet files with schema validation, so that missing columns fail instead of being read as nulls."""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from blotter.sources.filesystem import Location
from blotter.sources.schemas import SchemaError, column_types, get_schema

# SQL sentinel literal for each data type, greater than any value in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff no such column'",
    "int": "2147483647",
    "bigint": "9223372036854775807L",
    "date": "DATE '+99999-12-31'",
}


@lru_cache(maxsize=1024)
def _read_parquet_types(
    spark: SparkSession, file: str, version: tuple[int, int]
) -> dict[str, str]:
    """Return a Parquet file's column types. ``version`` is only used to invalidate the cache after a rewrite."""
    return {
        name.lower(): data_type for name, data_type in spark.read.parquet(file).dtypes
    }


def _validate_schema(spark: SparkSession, name: str, uris: Sequence[str]) -> str:
    """Return the table's declared schema for these files. Raises ``SchemaError`` if any file does not match it."""
    types_by_file = {
        file: _read_parquet_types(spark, file, Location(spark, file).version())
        for file in map(unquote, uris)
    }
    schema = get_schema(
        name,
        [column for actual_types in types_by_file.values() for column in actual_types],
    )
    errors = [
        f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')} in {file}"
        for column, data_type in column_types(schema).items()
        for file, actual_types in types_by_file.items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return schema


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add defaults to the schema so that Spark fills missing columns with their sentinel instead of null."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                True,
                {"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in schema
        ]
    )


def _find_suspect_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Return the ``file`` of each row that is missing a column or happens to contain a sentinel value.

    The predicate is pushed down, so valid files are skipped using footer statistics, without reading their rows.
    """
    has_sentinel = " OR ".join(
        f"{field.name} = {_get_sentinel(field)}" for field in schema
    )
    df = spark.read.schema(_with_sentinel_defaults(schema)).parquet(*paths)
    return df.filter(has_sentinel).select(col("_metadata.file_path").alias("file"))


def read_validated(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files with the table's declared schema. Raises ``SchemaError`` if a non-empty file lacks a column.

    Types are validated in the first and last files. In other files, an incompatible type fails at read time.
    """
    df = spark.read.schema(get_schema(name)).parquet(*paths)
    files = sorted(df.inputFiles())
    boundary_files = [*files[:1], *files[-1:]]
    remaining_files = files[1:-1]
    schema = _validate_schema(spark, name, boundary_files)
    if schema != get_schema(name):
        df = spark.read.schema(schema).parquet(*paths)
    if remaining_files:
        suspect_files_df = _find_suspect_files(spark, df.schema, paths)
        while suspect_file := suspect_files_df.agg(F.min("file")).first()[0]:
            _validate_schema(spark, name, [*boundary_files, suspect_file])
            suspect_files_df = suspect_files_df.filter(col("file") > suspect_file)
    return df


def read_validated_stream(
    spark: SparkSession, name: str, folder: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream a table's Parquet files. A micro-batch fails if any of its files lacks a column that the query uses.

    Raises ``SchemaError`` immediately if the first or last existing file does not match the declared schema.
    """
    existing_df = spark.read.schema(get_schema(name)).parquet(folder)
    files = sorted(existing_df.inputFiles())
    _validate_schema(spark, name, [*files[:1], *files[-1:]])

    def require_column(field: StructField) -> Column:
        value = col(field.name)
        error_message = concat(
            lit(f"{name}.{field.name} is missing in "), "_metadata.file_path"
        )
        return (
            when(value == expr(_get_sentinel(field)), raise_error(error_message))
            .otherwise(value)
            .alias(field.name)
        )

    stream_df = spark.readStream.load(
        folder, "parquet", _with_sentinel_defaults(existing_df.schema), **options
    )
    return stream_df.select(*map(require_column, existing_df.schema))


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet writer options that add an adaptively sized Bloom filter on ``column`` to each row group.

    Min/max statistics cannot prune row groups for random IDs. With the filter, a point lookup skips nearly all of them.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 * 2**20),
    }
