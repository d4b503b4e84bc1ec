"""Test helpers for running SQL on DuckDB and comparing results regardless of row order."""

import contextlib
import io
import math
import threading
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from blotter.plans.warehouse.tables import (
    CONSTRAINTS,
    QUARANTINED_FACTS,
    WAITING_INCIDENTS,
)
from blotter.sources.store import TableStore

_STDOUT_LOCK = threading.Lock()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per Parquet file in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return connect(folder).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes of its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert stages, "The action ran no job."
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so rounding errors cannot misalign the rows being compared."""

    def sort_key(row: Sequence) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the folder's tables."""
    connection = connect(folder)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, connection.execute(sql).fetchall())


def assert_same_warehouse(
    store: TableStore, expected_store: TableStore, exclude: Sequence[str] = ()
) -> None:
    """Assert that the warehouse, quarantine and waiting tables match, skipping tables or columns in ``exclude``."""
    for name in {*CONSTRAINTS, QUARANTINED_FACTS, WAITING_INCIDENTS} - set(exclude):
        assert_rows(
            store.read(name).drop(*exclude), expected_store.read(name).drop(*exclude)
        )
