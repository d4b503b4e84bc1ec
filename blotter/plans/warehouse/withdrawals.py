"""Taking deliveries that were loaded in error out of a stored warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from blotter.operators.incidents import (
    CASE_KEY,
    case_files,
    build_case_files_for_keys,
    combine_cases,
    explode_incidents,
    get_located_incidents,
    compute_timeline_changes,
)
from blotter.operators.joins import join_lookup
from blotter.plans.incremental.receipts import should_ingest, mark_withdrawn
from blotter.plans.warehouse.dimensions import write_calendar
from blotter.plans.warehouse.further_deliveries import revise_incidents
from blotter.plans.warehouse.journal import DELIVERY_KEY, read_journal
from blotter.plans.warehouse.model import require_warehouse
from blotter.plans.warehouse.tables import (
    CASE_FILES,
    MONTH_COLUMN,
    RECEIPTS,
    RETIRED_IDS,
    WITHDRAWALS,
)
from blotter.session import run_concurrently
from blotter.sources.schemas import STREET, feed_tables
from blotter.sources.scratch import Materializer, passing_snapshots
from blotter.sources.store import TableStore, Transaction


def _get_withdrawn_generated_ids(history: DataFrame) -> DataFrame:
    """Return the generated ids of withdrawn reports. Copies were numbered by ``offer_no``, then ``delivered_on``."""
    running_total = F.sum("report_rows").over(
        Window.partitionBy(*CASE_KEY).orderBy("offer_no", "delivered_on")
    )
    copies = history.filter("generated").withColumns(
        {
            "own_rows": col("report_rows"),
            "report_rows": running_total,
            "report_id": col("crime_id"),
        }
    )
    withdrawn = explode_incidents(
        get_located_incidents(copies.filter("is_leaving")),
        expr("report_rows - own_rows"),
    )
    return withdrawn.select("crime_id", MONTH_COLUMN, "report_id")


def take_out(
    transaction: Transaction,
    journal: DataFrame,
    is_named: Column,
    snapshot: Materializer,
) -> None:
    """Retract the ``read_journal`` rows matching ``is_named``, recomputing only the affected cases from the rest."""
    warehouse = require_warehouse(transaction.store)
    spark = transaction.store.spark
    forces = warehouse.feeds.forces
    is_active = ~col("is_withdrawn")
    status_flags = {
        "is_leaving": is_active & is_named,
        "is_staying": is_active & ~is_named,
    }
    journal = journal.withColumns(status_flags)
    affected_keys = snapshot(case_files(journal.filter("is_leaving")).select(*CASE_KEY))
    history = snapshot(
        build_case_files_for_keys(
            affected_keys,
            journal,
            forces,
            per=["offer_no", "delivered_on", *status_flags],
        )
    )

    # Leave cases with generated ids unchanged so that retired sequence numbers are never reused.
    join_affected = partial(
        join_lookup,
        warehouse.read(CASE_FILES),
        affected_keys.filter("NOT generated"),
        CASE_KEY,
    )
    before = combine_cases(join_affected("left_semi"), forces).select(
        *CASE_KEY, struct("*").alias("before")
    )
    after = combine_cases(history.filter("is_staying AND NOT generated"), forces)

    def write_cases() -> None:
        transaction.accumulate(
            CASE_FILES,
            combine_cases(join_affected("left_anti"), forces),
            CASE_KEY,
            afresh=True,
        )
        transaction.accumulate(CASE_FILES, after, CASE_KEY)

    def write_incidents() -> None:
        retired_ids = snapshot(_get_withdrawn_generated_ids(history))
        transaction.append(RETIRED_IDS, retired_ids)
        added, withdrawn = compute_timeline_changes(
            before.join(after, list(CASE_KEY), "left")
        )
        revise_incidents(
            transaction, added, withdrawn.unionByName(retired_ids.drop("report_id"))
        )

    street_rows = journal.filter(col("is_staying") & (col("feed") == STREET))
    rebuild_calendar = partial(
        write_calendar, transaction, warehouse.calendar, street_rows, afresh=True
    )
    run_concurrently(spark, [write_incidents, write_cases, rebuild_calendar])


def withdraw_deliveries(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str],
    first_day: date,
    last_day: date = date.max,
) -> DataFrame:
    """Withdraw the deliveries of ``feeds`` from ``first_day`` to ``last_day`` and return all withdrawals to date.

    The warehouse in ``folder`` then matches one that never loaded those rows: the reports and outcomes they superseded
    are restored. Label ids and remaining incident ids are preserved, and the raw feeds are not read. Corrected files
    can be loaded afterwards; ``load_delivery`` skips the withdrawn files as long as they are unchanged.

    The withdrawal is atomic, and a no-op if no loaded rows match.
    """
    store = TableStore(spark, folder)
    warehouse = require_warehouse(store)
    if isinstance(feeds, str) or not set(feeds) <= set(
        feed_tables(warehouse.feeds.forces)
    ):
        raise ValueError(
            f"feeds must be a list of some of {', '.join(feed_tables(warehouse.feeds.forces))}."
        )
    delivery_filter = col("table_name").isin(list(feeds)) & col("delivered_on").between(
        first_day, last_day
    )
    receipts = store.read(RECEIPTS)
    batch_id = store.next_batch(WITHDRAWALS)
    deliveries = (
        receipts.filter(delivery_filter & should_ingest() & ~col("is_withdrawn"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("offer_no").alias("last_offer_no"),
        )
        .withColumn("withdrawal_no", lit(batch_id + 1))
    )
    if not deliveries.isEmpty():
        with store.transaction() as transaction, passing_snapshots(spark) as snapshot:
            writes = [
                partial(
                    take_out,
                    transaction,
                    read_journal(warehouse.read),
                    delivery_filter,
                    snapshot,
                ),
                partial(transaction.append, WITHDRAWALS, deliveries),
                partial(
                    transaction.replace,
                    RECEIPTS,
                    mark_withdrawn(receipts, delivery_filter),
                ),
            ]
            run_concurrently(spark, writes)
            transaction.mark_applied(WITHDRAWALS, batch_id)
    return store.read(WITHDRAWALS).select("withdrawal_no", *DELIVERY_KEY, "row_count")
