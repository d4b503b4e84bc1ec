"""Read large CSV files in parallel, even when quoted values contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes. Only a line with an odd number of quotes toggles
that state, so it can be derived by counting such preceding lines: a prefix sum over the file's blocks plus a running
sum within each block. These lines come in pairs, and each pair delimits one multiline record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    from_csv,
    lit,
    lower,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blotter.operators.joins import join_lookup
from blotter.sources.schemas import SchemaError
from blotter.sources.scratch import Materializer, snapshot

# Matches zero or more complete fields followed by a quoted field that is still open at the end of the line.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|[^",]*+),)*+"(?:[^"]++|"")*+\z'

_BLOCK_KEYS = ["file", "block"]


def _read_raw_records(
    spark: SparkSession, files: Sequence[str], line_sep: str, materialize: Materializer
) -> DataFrame:
    """Return each unparsed ``record`` with its source ``file`` and an ``is_header`` flag."""
    # Materialize the lines so that both sums see the same blocks, even if executors are lost in between.
    lines_df = materialize(
        spark.read.text(list(files), lineSep=line_sep).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_no",
            "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 AS flips",
            "value",
        )
    )
    first_line = F.min(when(col("value") != "", struct("block", "line_no"))).alias(
        "first_line"
    )
    file_window = Window.partitionBy("file")
    blocks_df = materialize(
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(F.sum("flips").alias("flips"), first_line)
        .select(
            *_BLOCK_KEYS,
            (F.sum("flips").over(file_window.orderBy("block")) - col("flips")).alias(
                "earlier_flips"
            ),
            (F.sum("flips").over(file_window) % 2 == 1).alias("is_unclosed"),
            F.min("first_line").over(file_window)["line_no"].alias("header_line"),
        )
    )
    if unclosed_block := blocks_df.filter("is_unclosed").first():
        raise SchemaError(f"A quote is never closed in {unclosed_block.file}")

    earlier_flips_in_block = F.sum("flips").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    ) - col("flips")
    annotated_df = join_lookup(lines_df, blocks_df, _BLOCK_KEYS).withColumns(
        {
            "earlier_flips": col("earlier_flips") + earlier_flips_in_block,
            "is_header": expr("line_no = header_line"),
        }
    )
    starts_record = col("earlier_flips") % 2 == 0
    is_single_line = starts_record & (col("flips") == 0)

    # A quote inside an unquoted value would merge all records up to the next such quote.
    quote_error = raise_error(
        concat(lit("An unquoted value holds a quote in "), "file")
    )
    validated_line = when(
        starts_record & ~col("value").rlike(_UNCLOSED_QUOTE_PATTERN), quote_error
    ).otherwise(col("value"))
    sorted_lines = sort_array(
        collect_list(struct("block", "line_no", validated_line.alias("value")))
    )
    multi_line_df = (
        annotated_df.filter(~is_single_line)
        .groupBy("file", expr("earlier_flips div 2"))
        .agg(
            concat_ws(line_sep, sorted_lines["value"]).alias("record"),
            bool_or("is_header").alias("is_header"),
        )
    )
    single_line_df = annotated_df.filter(
        is_single_line & (col("value") != "")
    ).selectExpr("file", "value AS record", "is_header")
    return single_line_df.unionByName(multi_line_df.select(single_line_df.columns))


def read_split_csv(
    spark: SparkSession,
    files: Sequence[str],
    schema: str,
    options: Mapping[str, object],
    materialize: Materializer = snapshot,
) -> DataFrame:
    """Read CSV files with headers, splitting each across tasks. Results match Spark's reader with the same options.

    The text is materialized and shuffled once. Quoting that violates RFC 4180 fails the read.
    """
    parser_options = {
        name: str(value)
        for name, value in options.items()
        if name not in ("header", "lineSep")
    }
    is_data = ~col("is_header")
    if options["enforceSchema"] == "false":
        names = StructType.fromDDL(schema).names
        header = from_csv(
            lower("record"),
            ", ".join(f"{name} string" for name in names),
            parser_options,
        )
        header_matches = header == struct(
            *(lit(name.lower()).alias(name) for name in names)
        )
        header_error = raise_error(
            concat(lit("The CSV header does not conform to the schema in "), "file")
        )
        is_data = (
            when(is_data, True).when(header_matches, False).otherwise(header_error)
        )
    records_df = _read_raw_records(
        spark, files, options["lineSep"], materialize
    ).filter(is_data)
    return records_df.select(
        from_csv("record", schema, parser_options).alias("fields")
    ).select("fields.*")
