"""Reconcile a stored warehouse with its loaded deliveries and repair any mismatches.

A load validates only what it changes, so files that are later lost, duplicated or modified go undetected. This module
recomputes the incident tables from the case files and dimensions and compares them with the stored tables: first by
monthly checksum, which shuffles little more than aggregates, then by id within the mismatched months only.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from blotter.functions.keys import row_checksum
from blotter.operators.dictionaries import encode_labels
from blotter.operators.ids import pack_ids, unpack_ids
from blotter.operators.incidents import CASE_KEY, build_case_files_for_keys
from blotter.operators.joins import join_lookup, join_sparse
from blotter.operators.reshape import union_all
from blotter.plans.warehouse.force_load import REJECTED_INCIDENTS
from blotter.plans.warehouse.incidents import split_facts_by_table, note_waiting
from blotter.plans.warehouse.journal import read_journal
from blotter.plans.warehouse.model import StoredWarehouse, require_warehouse
from blotter.plans.warehouse.tables import (
    CONSTRAINTS,
    DIM_CRIME,
    DIM_CRIME_COLUMNS,
    MONTH_COLUMN,
    ConstraintError,
    check_tables,
)
from blotter.session import run_concurrently
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot
from blotter.sources.store import TableStore, Transaction

# Audit table of repaired rows, by ``repair_no``.
REPAIRS = "repairs"

MISSING = "missing"
SURPLUS = "surplus"
REPEATED = "repeated"
ALTERED = "altered"

Tables = Mapping[str, DataFrame]


def compare_rows(
    expected: DataFrame, stored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``expected_rows``, ``stored_rows`` and ``agrees`` (checksum match on all stored columns) per group."""

    def compute_checksums(df: DataFrame, side: str) -> DataFrame:
        columns = [col(field.name).cast(field.dataType) for field in stored.schema]
        return df.select(*group_cols, row_checksum(*columns).alias(side))

    checksums = union_all(
        [compute_checksums(expected, "expected"), compute_checksums(stored, "stored")]
    )
    packed = pack_ids(checksums)
    comparison = packed.groupBy(*packed.drop("expected", "stored").columns).agg(
        count("expected").alias("expected_rows"),
        count("stored").alias("stored_rows"),
        F.sum("expected").eqNullSafe(F.sum("stored")).alias("agrees"),
    )
    return unpack_ids(comparison)


def _compare_tables(
    expected: Tables, stored: Tables, group_cols: Sequence[str]
) -> DataFrame:
    return union_all(
        compare_rows(df, stored[name], group_cols).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in expected.items()
    )


def _get_expected_and_stored(
    warehouse: StoredWarehouse, materialize: Materializer
) -> tuple[Tables, Tables]:
    encoded = materialize(
        encode_labels(warehouse.itemised_timeline(), warehouse.dictionaries)
    )
    expected = {
        DIM_CRIME: encoded.selectExpr(*DIM_CRIME_COLUMNS),
        **split_facts_by_table(encoded, warehouse),
    }
    return expected, {name: warehouse.read(name) for name in expected}


def _filter_by_months(tables: Tables, months: Sequence[int | None]) -> Tables:
    month_filter = col(MONTH_COLUMN).isin(months) | isnull(MONTH_COLUMN) & lit(
        None in months
    )
    return {name: df.filter(month_filter) for name, df in tables.items()}


def _find_mismatches(expected: Tables, stored: Tables) -> DataFrame:
    fault_type = (
        when(col("stored_rows") == 0, MISSING)
        .when(col("expected_rows") == 0, SURPLUS)
        .when(col("stored_rows") > 1, REPEATED)
        .otherwise(ALTERED)
    )
    mismatches = _compare_tables(expected, stored, [MONTH_COLUMN, "crime_id"]).filter(
        "NOT agrees"
    )
    return mismatches.select(
        "table_name", MONTH_COLUMN, "crime_id", fault_type.alias("fault")
    )


def _verify_cases_against_journal(
    store: TableStore, warehouse: StoredWarehouse, faults: DataFrame
) -> None:
    """Raise if the case files for ``faults`` differ from the journal, since they may themselves be corrupt."""
    ids = faults.selectExpr(
        "explode(array(crime_id, regexp_replace(crime_id, '-[0-9]+$', ''))) AS crime_id"
    )
    if REJECTED_INCIDENTS in store:
        ids = ids.join(store.read(REJECTED_INCIDENTS), "crime_id", "left_anti")

    def select_comparison_columns(cases: DataFrame) -> DataFrame:
        reported = cases.filter("report IS NOT NULL")
        outcome = "try_element_at(outcomes, report.force_name)"
        copies = "IF(generated, report_rows, 1)"
        return reported.selectExpr(
            *CASE_KEY, "report", f"{outcome} AS outcome", f"{copies} AS copies"
        )

    # Case files for reports without an id still count their withdrawn copies.
    journal_rows = read_journal(warehouse.read).filter(
        "NOT is_withdrawn OR crime_id IS NULL"
    )
    stored_cases = join_lookup(warehouse.cases, ids, "crime_id", "left_semi")
    expected_and_stored = select_comparison_columns(
        build_case_files_for_keys(ids, journal_rows, warehouse.feeds.forces)
    ), select_comparison_columns(stored_cases)
    if (
        mismatch := compare_rows(*expected_and_stored, CASE_KEY)
        .filter("NOT agrees")
        .first()
    ):
        raise ConstraintError(
            f"The case files and the journal disagree on {mismatch.crime_id}; rebuild the warehouse."
        )


def _repair_table(
    transaction: Transaction, name: str, expected: DataFrame, faults: DataFrame
) -> None:
    repair_keys = faults.filter(col("table_name") == name).select(
        "crime_id", MONTH_COLUMN
    )
    transaction.revise(
        name,
        join_sparse(
            expected, repair_keys.drop(MONTH_COLUMN), ["crime_id"], "left_semi"
        ),
        repair_keys,
        MONTH_COLUMN,
    )


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the incident dimension and the fact, quarantine and waiting tables with the loaded deliveries.

    Returns, per table and month, the ``expected_rows``, the ``stored_rows`` and whether every value ``agrees``.
    Incidents with a null month form their own group. This check is read-only and does not read the raw feeds.
    """
    warehouse = require_warehouse(TableStore(spark, folder))
    with passing_snapshots(spark) as materialize:
        return snapshot(
            _compare_tables(
                *_get_expected_and_stored(warehouse, materialize), [MONTH_COLUMN]
            )
        )


def repair_warehouse(
    spark: SparkSession, folder: str, remove_surplus: bool = False
) -> DataFrame:
    """Repair the months that fail ``verify_warehouse`` and return the ``fault`` of each affected row.

    ``missing``, ``repeated`` and ``altered`` rows are restored with their original ids. ``surplus`` rows are deleted
    only with ``remove_surplus``, since valid rows also appear surplus if a dictionary or the geography loses entries.

    Raises ``ConstraintError`` without committing if the journal contradicts the case files for those rows, or if the
    repaired warehouse would still have mismatches or violate a constraint. A no-op if the warehouse is consistent.
    """
    store = TableStore(spark, folder)
    warehouse = require_warehouse(store)
    batch_id = store.next_batch(REPAIRS)
    with passing_snapshots(spark) as materialize:
        expected, stored = _get_expected_and_stored(warehouse, materialize)
        mismatched_months = (
            _compare_tables(expected, stored, [MONTH_COLUMN])
            .filter("NOT agrees")
            .select(MONTH_COLUMN)
            .distinct()
        )
        filter_months = partial(
            _filter_by_months,
            months=[month for (month,) in mismatched_months.collect()],
        )
        faults = snapshot(
            _find_mismatches(filter_months(expected), filter_months(stored)).withColumn(
                "repair_no", lit(batch_id + 1)
            )
        )
        counts = dict(faults.groupBy("fault").count().collect())
        if not counts:
            return faults
        if SURPLUS in counts and not remove_surplus:
            raise ConstraintError(
                f"No delivery explains {counts[SURPLUS]} stored rows; remove_surplus drops them."
            )
        _verify_cases_against_journal(store, warehouse, faults)
        with store.transaction() as transaction:
            repairs = [
                partial(_repair_table, transaction, name, df, faults)
                for name, df in expected.items()
            ]
            run_concurrently(
                spark, [*repairs, partial(transaction.append, REPAIRS, faults)]
            )
            repaired = {name: transaction.read(name) for name in expected}
            if (
                mismatch := _compare_tables(
                    filter_months(expected), filter_months(repaired), [MONTH_COLUMN]
                )
                .filter("NOT agrees")
                .first()
            ):
                raise ConstraintError(
                    f"{mismatch.table_name} still differs in {mismatch[MONTH_COLUMN]}; rebuild the warehouse."
                )
            check_tables({name: transaction.read(name) for name in CONSTRAINTS})
            note_waiting(transaction, warehouse.calendar)
            transaction.mark_applied(REPAIRS, batch_id)
    return faults
