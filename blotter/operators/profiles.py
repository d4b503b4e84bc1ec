"""Column-level profiling statistics for tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField

from blotter.operators.reshape import explode_variants, union_all


def profile_columns(
    tables: Mapping[str, DataFrame],
    build_aggregates: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``table_name`` and ``column_name`` with the statistics defined by ``build_aggregates``.

    Each table is scanned once, and only one row per task is shuffled.
    """
    return union_all(
        table.select(
            explode_variants(
                {
                    "table_name": name,
                    "column_name": field.name,
                    **build_aggregates(field),
                }
                for field in table.schema
            )
        )
        for name, table in tables.items()
    )
