"""Assign sequence numbers within large groups without moving a whole group to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from blotter.operators.joins import join_lookup
from blotter.sources.scratch import Materializer, snapshot


def assign_sequence_numbers(
    df: DataFrame,
    number_col: str,
    group_col: str,
    order_col: str,
    materialize: Materializer = snapshot,
) -> DataFrame:
    """Fill nulls in ``number_col`` with sequence numbers, continuing from each group's maximum or starting at 1.

    Rows are numbered by ``order_col``, which must be unique within a group; ``group_col`` must not be null. They are range-partitioned,
    sorted and materialized to fix their positions. A window over one row per group and partition then computes the offsets.
    """
    is_new = isnull(number_col)
    ordered = df.repartitionByRange(group_col, is_new, order_col).sortWithinPartitions(
        group_col, is_new, order_col
    )
    indexed = materialize(
        ordered.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(group_col, "_range").agg(
        F.max(number_col).alias("highest"),
        count_if(is_new).alias("new_rows"),
        F.max("_place").alias("last_place"),
    )
    group_window = Window.partitionBy(group_col)
    max_existing = coalesce(F.max("highest").over(group_window), lit(0))
    last_number = max_existing + F.sum("new_rows").over(group_window.orderBy("_range"))
    offsets = partition_stats.select(
        group_col, "_range", (last_number - col("last_place")).alias("_offset")
    )
    sequence_number = coalesce(number_col, col("_place") + col("_offset")).cast(
        df.schema[number_col].dataType
    )
    return (
        join_lookup(indexed, offsets, [group_col, "_range"])
        .withColumn(number_col, sequence_number)
        .select(df.columns)
    )
