"""Incrementally update the final outcomes table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.outcomes import (
    OUTCOME_COLUMNS,
    OUTCOME_GROUPING,
    OUTCOME_KEY,
    combine_outcomes,
    get_final_outcomes,
    merge_final_outcomes,
)
from blotter.plans.incremental.cases import accumulate_batch
from blotter.plans.incremental.deliveries import (
    apply_once,
    pending_deliveries,
    receipts_name,
)
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES, OUTCOME
from blotter.sources.store import TableStore, Transaction

CURRENT_OUTCOMES = "current_outcomes"


def merge_outcomes(
    transaction: Transaction, outcome_rows: DataFrame, table: str = CURRENT_OUTCOMES
) -> None:
    """Upsert newly delivered outcome rows. A late-arriving row for an earlier month never overwrites a later outcome.

    ``<table>_revisions`` records every id affected by the merge, with its old and new outcome.
    It is empty after the initial load.
    """
    batch = get_final_outcomes(outcome_rows)
    existing, incoming = accumulate_batch(
        transaction, f"{table}_by_delivery", batch, OUTCOME_GROUPING, combine_outcomes
    )
    revisions = merge_final_outcomes(combine_outcomes(existing), incoming)
    if table in transaction:
        revisions = transaction.replace(f"{table}_revisions", revisions)
    else:
        transaction.create(f"{table}_revisions", revisions.schema)
    deletes = revisions.filter("old_report_count > 0").selectExpr(
        *OUTCOME_KEY, "old_outcome_date AS outcome_date"
    )
    transaction.revise(
        table, revisions.selectExpr(*OUTCOME_COLUMNS), deletes, "outcome_date"
    )


def late_outcome_merge(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    cutoff: date = date(2016, 1, 1),
) -> DataFrame:
    """Load the final outcomes delivered before ``cutoff``, merge in the rest, and return the inserts and updates."""
    feeds = Feeds(spark, folder, forces)
    store = TableStore(spark, output_dir)
    receipts_table = receipts_name(store, CURRENT_OUTCOMES, feeds)
    for delivery in pending_deliveries(
        store, receipts_table, feeds, [cutoff], [OUTCOME]
    ):
        apply_once(store, delivery, merge_outcomes)
    return (
        store.read(f"{CURRENT_OUTCOMES}_revisions")
        .filter("action IS NOT NULL")
        .selectExpr(
            *OUTCOME_KEY,
            "action",
            "old_outcome_date",
            "old_outcome_type",
            "outcome_date",
            "outcome_type",
        )
    )
