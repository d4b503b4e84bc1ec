"""Key and not-null constraints. Parquet does not enforce them, so they are validated before a table is published.

Null checks and foreign key checks against lookup tables run map-side. Only primary keys are shuffled.
"""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from blotter.operators.joins import join_lookup
from blotter.operators.reshape import union_all


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in a column of a parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Constraints:
    """The integrity constraints of one table. Primary key columns are implicitly required."""

    primary_key: Sequence[str]
    required: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    def links(self, parents: Container[str], on_own_key: bool) -> list[ForeignKey]:
        """Return the foreign keys to ``parents`` that are also the primary key if ``on_own_key``, otherwise the rest.

        A parent referenced by the primary key is at least as large as this table. Others are treated as lookup tables.
        """
        candidates = [fk for fk in self.foreign_keys if fk.parent in parents]
        return [
            fk
            for fk in candidates
            if ([fk.column] == list(self.primary_key)) == on_own_key
        ]


def _build_violation_rows(
    df: DataFrame, checks: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Return one row per violation. ``checks`` maps constraint names to SQL for (failure condition, value, count)."""
    entries = [
        f"'{name}', string({value}), IF({cond}, {count}, 0L)"
        for name, (cond, value, count) in checks.items()
    ]
    return (
        df.filter(" OR ".join(cond for cond, _, _ in checks.values()))
        .selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (`constraint`, value, row_count)"
        )
        .filter("row_count > 0")
    )


def _find_row_violations(
    table: str, rules: Constraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = tables[table]
    required = (*rules.primary_key, *rules.required)
    checks = {
        f"{table}: {column} not null": (f"{column} IS NULL", "'null'", "1")
        for column in required
    }
    for fk in rules.links(tables, on_own_key=False):
        found_col = f"{fk.column}_found"
        parent_df = tables[fk.parent].selectExpr(
            f"{fk.parent_column} AS {fk.column}", f"true AS {found_col}"
        )
        df = join_lookup(df, parent_df, fk.column, "left")
        is_orphan = f"{fk.column} IS NOT NULL AND {found_col} IS NULL"
        checks[f"{table}: {fk.column} in {fk.parent}"] = is_orphan, fk.column, "1"
    return _build_violation_rows(df, checks)


def _find_key_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints],
    by_hash: bool,
) -> DataFrame:
    """Find duplicate and orphaned primary keys across tables in one aggregation, grouping each key with its parent."""
    group_by_key: dict[tuple, tuple] = {}

    def register_key(key_spec: tuple, group: tuple) -> str:
        group_by_key[key_spec] = group
        return f"count_{list(group_by_key).index(key_spec)}"

    checks = {}
    for table, rules in constraints.items():
        table_key = (table, *rules.primary_key)
        count_col = register_key(table_key, table_key)
        checks[f"{table}: unique {', '.join(rules.primary_key)}"] = (
            f"{count_col} > 1",
            "value",
            count_col,
        )
        for fk in rules.links(tables, on_own_key=True):
            parent_key = fk.parent, fk.parent_column
            is_orphan = f"{register_key(table_key, parent_key)} > 0 AND {register_key(parent_key, parent_key)} = 0"
            checks[f"{table}: {fk.column} in {fk.parent}"] = (
                is_orphan,
                "value",
                count_col,
            )
    key_specs = list(group_by_key)

    def select_key_values(table: str, *columns: str) -> DataFrame:
        key_expr = " || ', ' || ".join(f"string({column})" for column in columns)
        group_id = key_specs.index(group_by_key[table, *columns])
        key_id = key_specs.index((table, *columns))
        return tables[table].selectExpr(
            f"{key_expr} AS value", f"{group_id} AS family", f"{key_id} AS member"
        )

    counts = [
        expr(f"count_if(member = {key_id}) AS count_{key_id}")
        for key_id in range(len(key_specs))
    ]
    keys = union_all(select_key_values(*key_spec) for key_spec in key_specs).filter(
        "value IS NOT NULL"
    )
    if by_hash:
        keys = keys.withColumn("value", xxhash64("value"))
    return _build_violation_rows(keys.groupBy("value", "family").agg(*counts), checks)


def find_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints],
    by_hash: bool = False,
) -> DataFrame:
    """Return the ``row_count`` per violated ``constraint`` and offending ``value``. Valid tables produce no rows.

    A foreign key is validated only if its parent is in ``tables``.

    ``by_hash`` shuffles 64-bit hashes instead of primary keys, so any violations must be confirmed without it.
    It never misses a duplicate key, and misses an orphan only if its hash collides with that of a parent key.
    """
    row_violations = union_all(
        _find_row_violations(table, rules, tables)
        for table, rules in constraints.items()
    )
    violation_counts = row_violations.groupBy("constraint", "value").agg(
        F.sum("row_count").alias("row_count")
    )
    return _find_key_violations(tables, constraints, by_hash).unionByName(
        violation_counts
    )
