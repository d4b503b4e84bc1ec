"""Apply corrected deliveries: files that a sender reissues with rows added, changed or removed.

A corrected file has a new checksum, so a normal load would duplicate the reports that have no id. Instead, it is
compared row by row with the data already loaded for its delivery days, and only the difference is applied.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from blotter.operators.ids import pack_ids, unpack_ids
from blotter.operators.incidents import COPIES_PER_BLOCK
from blotter.operators.joins import join_lookup
from blotter.plans.incremental.receipts import (
    RewrittenDelivery,
    compute_daily_fingerprints,
    build_deduplicated_receipts,
    supersede,
)
from blotter.plans.warehouse.further_deliveries import (
    accepted_rows,
    merge_delivery,
    open_offer,
)
from blotter.plans.warehouse.journal import (
    DELIVERED_CASE_KEY,
    DELIVERY_KEY,
    read_journal,
    with_case_id,
    join_superseded_cases,
)
from blotter.plans.warehouse.model import Warehouse, require_warehouse
from blotter.plans.warehouse.reports import report
from blotter.plans.warehouse.tables import RECEIPTS, SUPERSEDED_CASES
from blotter.plans.warehouse.withdrawals import take_out
from blotter.sources.feeds import FileSubsetFeeds, delivery_day
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot
from blotter.sources.store import TableStore, Transaction

# Audit table of what each correction changed, identified by the ``offer_no`` of its files.
CORRECTIONS = "delivery_corrections"

NEW = "new"
IDENTICAL = "identical"
GROWN = "grown"
SHRUNK = "shrunk"
ALTERED = "altered"
UNRELATED = "unrelated"


def count_row_occurrences(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both DataFrames, as columns ``loaded`` and ``offered``.

    The comparison is null-safe. One aggregation replaces a join, so duplicates are combined before the shuffle.
    """
    combined = loaded.withColumn("is_offered", lit(False)).unionByName(
        incoming.withColumn("is_offered", lit(True))
    )
    counts = count_if(~col("is_offered")).alias("loaded"), count_if("is_offered").alias(
        "offered"
    )
    return unpack_ids(
        pack_ids(combined).groupBy(*pack_ids(incoming).columns).agg(*counts)
    )


def summarize_daily_differences(row_counts: DataFrame) -> DataFrame:
    """Count kept, added and removed rows per feed and delivery day, and classify the change in ``verdict``."""
    kept_count = least("loaded", "offered")
    daily_counts = row_counts.groupBy(*DELIVERY_KEY).agg(
        F.sum(kept_count).alias("kept_rows"),
        F.sum(col("offered") - kept_count).alias("added_rows"),
        F.sum(col("loaded") - kept_count).alias("removed_rows"),
    )
    has_kept, has_added, has_removed = (
        col(f"{name}_rows") > 0 for name in ("kept", "added", "removed")
    )
    change_type = (
        when(~has_kept, when(has_removed, UNRELATED).otherwise(NEW))
        .when(has_added, when(has_removed, ALTERED).otherwise(GROWN))
        .when(has_removed, SHRUNK)
        .otherwise(IDENTICAL)
    )
    return daily_counts.withColumn("verdict", change_type)


def _compare_incoming_rows(warehouse: Warehouse, receipts: DataFrame) -> DataFrame:
    """Count row occurrences in the incoming files and in the data already loaded for the same delivery days."""
    incoming = (
        accepted_rows(warehouse.feeds, receipts)
        or FileSubsetFeeds(warehouse.feeds, {}).rows()
    )
    loaded = warehouse.delivered_rows().withColumn("delivered_on", delivery_day())
    loaded_for_days = join_lookup(
        loaded, compute_daily_fingerprints(receipts), DELIVERY_KEY, "left_semi"
    )
    return count_row_occurrences(
        loaded_for_days, incoming.withColumn("delivered_on", delivery_day())
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are split into blocks across tasks to avoid skew."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remaining_copies = explode(sequence("copies", lit(1), lit(-COPIES_PER_BLOCK)))
    blocks = rows.filter("copies > 0").withColumn("copies", remaining_copies)
    copy_index = explode(sequence(lit(1), least("copies", lit(COPIES_PER_BLOCK))))
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn("copies", copy_index)
        .drop("copies")
    )


def _check_shrinkage(differences: DataFrame, max_shrinkage: float) -> None:
    net_removed = expr("sum(removed_rows - added_rows)")
    loaded = expr("sum(removed_rows + kept_rows)")
    totals = (
        differences.filter(col("verdict") != NEW)
        .groupBy("table_name")
        .agg(net_removed.alias("lost"), loaded.alias("of"))
    )
    if violation := totals.filter(col("lost") > col("of") * max_shrinkage).first():
        raise RewrittenDelivery(
            f"{violation.table_name} would lose {violation.lost} of the {violation.of} rows of the corrected days. "
            "If the files are complete, allow that with max_shrinkage."
        )


def _apply_corrections(
    transaction: Transaction, row_counts: DataFrame, offer_no: int, keep: Materializer
) -> None:
    """Replace all of a case's rows for a delivery day if any were removed; otherwise load only the added rows."""
    cases_with_removals = (
        with_case_id(row_counts.filter("offered < loaded"))
        .select(*DELIVERED_CASE_KEY)
        .distinct()
    )
    superseded = keep(cases_with_removals.withColumn("struck_by", lit(offer_no)))
    is_superseded = isnotnull("struck_by")
    if not superseded.isEmpty():
        take_out(
            transaction,
            join_superseded_cases(read_journal(transaction.read), superseded),
            is_superseded,
            keep,
        )
        transaction.append(SUPERSEDED_CASES, superseded)
    copies = col("offered") - when(is_superseded, 0).otherwise(col("loaded"))
    inserts = keep(
        _explode_copies(
            join_superseded_cases(row_counts, superseded).withColumn("copies", copies)
        ).drop("struck_by")
    )
    if not inserts.isEmpty():
        merge_delivery(transaction, inserts.drop("loaded", "offered"))


@report
def compare_deliveries(
    spark: SparkSession, warehouse: Warehouse, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare ``files`` with the loaded data, counting kept, added and removed rows per feed and delivery day.

    ``files`` lists paths by feed. A day is ``new``, ``identical``, ``grown``, ``shrunk``, ``altered`` or, if it shares
    no rows with the loaded data, ``unrelated``. An unrelated delivery is probably another part of the same day and
    belongs in ``offer_files``; use ``correct_deliveries`` for grown, shrunk and altered days. Free text is not
    compared, and the warehouse is not modified.
    """
    receipts = snapshot(
        build_deduplicated_receipts(*open_offer(warehouse.feeds, files), offer_no=0)
    )
    return summarize_daily_differences(_compare_incoming_rows(warehouse, receipts))


def correct_deliveries(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, Sequence[str]],
    max_shrinkage: float = 0.25,
) -> DataFrame:
    """Replace the delivery days covered by ``files`` in the warehouse in ``folder``, and count the differences.

    The warehouse then matches one originally loaded with the corrected rows, and the result is the same as for
    ``compare_deliveries``. Label ids and generated ids are preserved, with one exception: identical reports without
    an id are indistinguishable, so they get new ids if a day now has fewer of them. Afterwards, both the corrected
    and the replaced files are treated as resent.

    A truncated file looks like a correction, so ``RewrittenDelivery`` is raised if a feed's corrected days
    would shrink by more than the fraction ``max_shrinkage``. Corrections are atomic and idempotent.
    """
    store = TableStore(spark, folder)
    warehouse = require_warehouse(store)
    existing_receipts = store.read(RECEIPTS)
    offer_no = store.next_batch(RECEIPTS)
    with passing_snapshots(spark) as materialize:
        receipts = materialize(
            build_deduplicated_receipts(*open_offer(warehouse.feeds, files), offer_no)
        )
        row_counts = materialize(_compare_incoming_rows(warehouse, receipts))
        differences = snapshot(summarize_daily_differences(row_counts))
        if (
            compute_daily_fingerprints(receipts)
            .subtract(compute_daily_fingerprints(existing_receipts))
            .isEmpty()
        ):
            return differences
        _check_shrinkage(differences, max_shrinkage)
        with store.transaction() as transaction:
            _apply_corrections(transaction, row_counts, offer_no, materialize)
            transaction.append(
                CORRECTIONS, differences.select(lit(offer_no).alias("offer_no"), "*")
            )
            transaction.replace(
                RECEIPTS, supersede(existing_receipts, receipts).hint("rebalance")
            )
            transaction.mark_applied(RECEIPTS, offer_no)
    return differences
