"""Helpers for unioning, reshaping and padding DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression for ``select`` that explodes each row into one row per variant.

    A variant maps output names to columns or constants. Unlike ``unpivot``, this supports multiple value columns.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, which avoids starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_variants(rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_row = {field.name: lit(None).cast(field.dataType) for field in schema}
    return create_literal_df(spark, [null_row]).limit(0)


def add_group_placeholders(
    df: DataFrame, groups: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Add one null-padded placeholder row per group so that aggregations include groups with no data."""
    return union_all([df, create_literal_df(df.sparkSession, groups)])


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    var_col: str,
    val_col: str,
) -> DataFrame:
    """Unpivot to long format, keeping nulls. ``labels`` maps each column to unpivot to its label in ``var_col``."""
    values = [col(column).alias(label) for column, label in labels.items()]
    return df.unpivot(list(id_cols), values, var_col, val_col)


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], months: Column
) -> DataFrame:
    """Return one row per series and month key in the ``months`` array, filling missing months with 0.

    ``df`` must have one row per series and ``date_key``. Other months are excluded before collecting, so the
    size of each series' list is bounded by the length of ``months``.
    """
    is_requested_month = array_contains(months, col("date_key"))
    by_month = map_from_entries(
        collect_list(when(is_requested_month, struct("date_key", struct(*measures))))
    )
    month_values = try_element_at("by_month", "date_key")
    return (
        df.groupBy(*keys)
        .agg(by_month.alias("by_month"))
        .withColumn("date_key", explode(months))
        .select(
            *keys,
            "date_key",
            *(coalesce(month_values[name], lit(0)).alias(name) for name in measures)
        )
    )
