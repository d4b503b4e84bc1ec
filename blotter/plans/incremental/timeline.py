"""Incrementally update the incident timeline table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.incidents import TIMELINE_COLUMNS, compute_timeline_changes
from blotter.plans.incremental.cases import merge_cases
from blotter.plans.incremental.deliveries import (
    apply_once,
    pending_deliveries,
    receipts_name,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.scratch import passing_snapshots
from blotter.sources.store import TableStore, Transaction

CURRENT_TIMELINE = "current_timeline"


def apply_timeline_changes(
    transaction: Transaction, table: str, inserts: DataFrame, deletes: DataFrame
) -> None:
    """Apply the output of ``compute_timeline_changes`` to an incident table partitioned by month."""
    spark = transaction.store.spark
    with passing_snapshots(spark) as snapshot:
        if table in transaction:
            inserts, deletes = run_concurrently(
                spark, [partial(snapshot, inserts), partial(snapshot, deletes)]
            )
        transaction.revise(table, inserts, deletes, "crime_date")


def merge_timeline(
    transaction: Transaction, rows: DataFrame, forces: Sequence[str] = DEFAULT_FORCES
) -> None:
    """Insert, update and delete the timeline rows affected by newly delivered rows.

    Additional copies of a report without an id continue the stored sequence numbers, so existing ids are stable.
    An incident is deleted when a report without an area supersedes one that had an area.
    """
    inserts, deletes = compute_timeline_changes(
        merge_cases(transaction, "timeline_cases", rows, forces)
    )
    apply_timeline_changes(
        transaction, CURRENT_TIMELINE, inserts.selectExpr(*TIMELINE_COLUMNS), deletes
    )


def delivery_merge(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    cutoffs: Sequence[date] = (date(2015, 1, 1), date(2016, 7, 1)),
) -> DataFrame:
    """Merge pending deliveries into the stored timeline, including late-arriving rows and corrections.

    Each date in ``cutoffs`` starts a new batch. The last batch is submitted twice to simulate a retry after a lost
    acknowledgement, and is applied only once. The result matches a full rebuild of the timeline from the feeds,
    including generated ids.
    """
    feeds = Feeds(spark, folder, forces)
    store = TableStore(spark, output_dir)
    deliveries = pending_deliveries(
        store, receipts_name(store, CURRENT_TIMELINE, feeds), feeds, cutoffs
    )
    for delivery in deliveries + deliveries[-1:]:
        apply_once(store, delivery, partial(merge_timeline, forces=feeds.forces))
    return store.read(CURRENT_TIMELINE)
