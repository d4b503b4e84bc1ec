"""Read and write RFC 4180 CSV files without altering values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.filesystem import Location
from blotter.sources.split_csv import read_split_csv

# Spark's defaults would escape quotes with backslashes, drop NUL characters near them, trim values on
# write, end a record at a quoted line break and accept any header. Empty strings are read back as null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Exports distinguish null (an empty field) from the empty string (a pair of quotes). Reading them back
# requires overriding the default null marker, which is the empty string; the custom marker is never written.
EXPORT_WRITE_OPTIONS = {**CSV_OPTIONS, "quoteAll": "false"}
EXPORT_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\uffff"}

# Spark reads a multiline CSV file in a single task. Split files large enough to fill more than this many tasks.
_MIN_TASKS_TO_SPLIT = 4
_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".deflate", ".snappy", ".lz4")


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    options: Mapping[str, object],
    split_above: int | None,
) -> DataFrame:
    """Read CSV files using a variant of ``CSV_OPTIONS``.

    Files larger than ``split_above`` bytes (by default, a few input partitions) are split across tasks, unless they
    are compressed or the parse mode tolerates malformed records.
    """
    reader = spark.read.schema(schema).options(**options)
    df = reader.csv(list(paths))
    if not options["multiLine"] or options["mode"] != "FAILFAST":
        return df
    if split_above is None:
        split_above = (
            _MIN_TASKS_TO_SPLIT
            * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
    files = [Location.from_uri(spark, uri) for uri in df.inputFiles()]
    large_files = {
        file.path
        for file in files
        if not file.path.endswith(_UNSPLITTABLE_EXTENSIONS)
        and file.file_bytes() > split_above
    }
    if not large_files:
        return df
    split_df = read_split_csv(spark, sorted(large_files), schema, options)
    small_files = [file.path for file in files if file.path not in large_files]
    return split_df.union(reader.csv(small_files)) if small_files else split_df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    crlf: bool = False,
    multi_line: bool = True,
    split_above: int | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, with an explicit schema.

    The read fails if a header or record does not match the schema. Splitting a large multiline file requires a
    shuffle, so disable ``multi_line`` if records are known not to span lines.
    """
    options = {
        **CSV_OPTIONS,
        "lineSep": "\r\n" if crlf else "\n",
        "multiLine": multi_line,
    }
    return read_csv_records(spark, [path], schema, options, split_above)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files that ``read_csv`` reads back unchanged."""
    df.write.options(**CSV_OPTIONS).csv(path)
