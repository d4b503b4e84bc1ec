"""Import delivered CSV files into typed staging tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField

from blotter.functions.measures import total
from blotter.operators.profiles import profile_columns
from blotter.operators.reshape import union_all
from blotter.operators.street_lines import (
    MALFORMED,
    STREET_FIELDS,
    WELL_FORMED,
    parse_street_lines,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.filesystem import Location
from blotter.sources.flat_files import read_csv
from blotter.sources.layouts import bloom_filter_options
from blotter.sources.schemas import DEFAULT_FORCES, SchemaError, warehouse_inputs
from blotter.sources.sender_files import SENDER_HEADERS, Headers, SenderFiles
from blotter.sources.store import TableStore

REJECTED_FILES = "rejected_files"

_OPTIONAL_TABLES = ("label_rules", "borough_budget")


def _import_statistics(field: StructField) -> dict[str, Column]:
    is_string = isinstance(field.dataType, StringType)
    return {
        "row_count": count("*"),
        "null_count": count_if(isnull(field.name)),
        "total_chars": (
            total(length(field.name)) if is_string else lit(None).cast("bigint")
        ),
    }


def _get_delivered_files(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str],
    headers: Headers,
    multi_line: bool,
) -> list[SenderFiles]:
    """Return the files for each warehouse input, plus the optional rules and budget tables if present."""
    names = warehouse_inputs(forces) + [
        name
        for name in _OPTIONAL_TABLES
        if Location(spark, _csv_path(folder, name)).exists()
    ]
    return run_concurrently(
        spark,
        [
            partial(
                SenderFiles, spark, _csv_path(folder, name), name, headers, multi_line
            )
            for name in names
        ],
    )


def _csv_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.csv"


def _stage_tables(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame],
    index_ids: bool,
) -> dict[str, DataFrame]:
    with TableStore(spark, output_dir).transaction() as transaction:
        write = partial(
            transaction.replace,
            options=bloom_filter_options("crime_id") if index_ids else None,
        )
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, [partial(write, *item) for item in tables.items()]
                ),
            )
        )


def stage_feeds(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    crlf: bool = False,
    multi_line: bool = True,
    headers: Headers | None = None,
    index_ids: bool = False,
    split_above: int | None = None,
) -> DataFrame:
    """Import the delivered ``<table>.csv`` files into typed staging tables, and return column statistics.

    The rules and budgets are also imported if present. An invalid header or a record that does not
    match its schema fails the whole import. ``output_dir`` can then be used as the ``folder`` of any other
    job. The result has row, null and character counts per stored column, to reconcile with the sender's.

    With ``headers``, a mapping from the senders' headers to columns for each table or feed type,
    columns may be in any order and extra columns are ignored. Set ``crlf`` for Windows line endings.
    Files larger than ``split_above`` bytes (default: the input size of four tasks) are read in parallel. Without
    ``multi_line``, values cannot contain line breaks, but any file is split without a shuffle. ``index_ids``
    adds Bloom filters to the feeds, so that ``incident_lookup`` and ``row_fates`` can skip most rows.
    """
    tables = {}
    for files in _get_delivered_files(spark, folder, forces, headers or {}, multi_line):
        if headers is None:
            path = _csv_path(folder, files.table)
            tables[files.table] = read_csv(
                spark, path, files.schema, crlf, multi_line, split_above
            )
        elif missing := files.missing_columns():
            raise SchemaError(
                "; ".join(
                    f"{file} lacks {', '.join(columns)}"
                    for file, columns in missing.items()
                )
            )
        else:
            tables[files.table] = files.accepted(split_above)
    return profile_columns(
        _stage_tables(spark, output_dir, tables, index_ids), _import_statistics
    )


def import_sender_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    multi_line: bool = True,
    headers: Headers = SENDER_HEADERS,
    index_ids: bool = False,
) -> DataFrame:
    """Import the files in each ``<table>.csv`` using their own headers, rejecting files with missing columns.

    ``headers`` maps the senders' headers to columns. Header case, column order, line endings and extra columns may
    vary between files. Rejected files are listed in ``rejected_files`` with their missing columns. The result has
    the ``stage_feeds`` statistics, plus each column's distinct count and the records rejected because it was missing.
    """
    delivered_files = _get_delivered_files(spark, folder, forces, headers, multi_line)
    tables = {files.table: files.accepted() for files in delivered_files}
    tables[REJECTED_FILES] = union_all(files.rejected() for files in delivered_files)
    staged = _stage_tables(spark, output_dir, tables, index_ids)
    rejected_counts = (
        staged.pop(REJECTED_FILES)
        .withColumn("column_name", explode("missing_columns"))
        .groupBy("table_name", "column_name")
        .agg(F.sum("records").alias("rejected_rows"))
    )
    column_stats = profile_columns(
        staged,
        lambda field: _import_statistics(field)
        | {"distinct_values": count_distinct(field.name)},
    )
    return column_stats.join(
        rejected_counts, ["table_name", "column_name"], "left"
    ).fillna(0, "rejected_rows")


def stage_street_csv(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the lines of delivered street files, staging the well-formed ones and quarantining the rest.

    A quarantined line keeps its file name, line number and raw text. The result has every non-header
    line, with its ``status`` and its six fields.
    """
    parsed = parse_street_lines(Feeds(spark, folder).table("street_lines"))
    is_well_formed = col("status") == WELL_FORMED
    with TableStore(spark, output_dir).transaction() as transaction:
        records, quarantined = transaction.split(
            parsed.withColumn("line_text", when(~is_well_formed, col("line_text"))),
            when(is_well_formed, "street_records").otherwise("quarantined_lines"),
            {
                "street_records": ("file_name", "line_no", *STREET_FIELDS),
                "quarantined_lines": ("file_name", "line_no", "line_text"),
            },
        ).values()
    lines = union_all(
        [
            records.withColumn("status", lit(WELL_FORMED)),
            quarantined.withColumn("status", lit(MALFORMED)),
        ]
    )
    return lines.selectExpr("file_name", "line_no", "status", *STREET_FIELDS)
