"""The journal: a log of every feed row loaded into the warehouse, excluding free-text columns.

Case files keep only the report and outcomes that survive deduplication, which is enough for incremental loads. Rolling
back a delivery or restoring an earlier date also requires the discarded rows. The journal is append-only and written
without a shuffle. A withdrawn delivery stays in it and is soft-deleted by an entry in ``withdrawn_deliveries``.
An entry in ``struck_cases`` soft-deletes only a delivery's rows for one case.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from blotter.functions.months import parse_month
from blotter.operators.incidents import case_id
from blotter.operators.joins import join_lookup, join_sparse
from blotter.plans.warehouse.tables import (
    JOURNAL,
    RECEIPTS,
    RETIRED_IDS,
    SUPERSEDED_CASES,
    WITHDRAWALS,
)
from blotter.sources.feeds import delivery_day
from blotter.sources.store import Transaction

JOURNAL_TABLES = [JOURNAL, WITHDRAWALS, SUPERSEDED_CASES, RETIRED_IDS]

DELIVERY_KEY = ["table_name", "delivered_on"]
DELIVERED_CASE_KEY = [*DELIVERY_KEY, "case_id"]

_WITHDRAWAL_SCHEMA = "table_name string, delivered_on date, row_count bigint, last_offer_no int, withdrawal_no int"
_SUPERSEDED_CASE_SCHEMA = (
    "table_name string, delivered_on date, case_id string, struck_by int"
)
_RETIRED_ID_SCHEMA = "crime_id string, report_id string"


def write_journal(
    transaction: Transaction, rows: DataFrame, afresh: bool = False
) -> None:
    """Append the current batch's rows to the journal, recreating the journal tables first if ``afresh``."""
    batch_no = lit(transaction.store.next_batch(RECEIPTS))
    entries = rows.withColumns({"delivered_on": delivery_day(), "offer_no": batch_no})
    if afresh:
        transaction.create(JOURNAL, entries.schema)
        transaction.create(WITHDRAWALS, StructType.fromDDL(_WITHDRAWAL_SCHEMA))
        transaction.create(
            SUPERSEDED_CASES, StructType.fromDDL(_SUPERSEDED_CASE_SCHEMA)
        )
        transaction.create(RETIRED_IDS, StructType.fromDDL(_RETIRED_ID_SCHEMA))
    transaction.append(JOURNAL, entries)


def with_case_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("case_id", case_id(parse_month("month_text")))


def join_superseded_cases(rows: DataFrame, superseded_cases: DataFrame) -> DataFrame:
    """Add ``struck_by``: the latest batch that superseded the row's case within its delivery, or null if none did."""
    latest = superseded_cases.groupBy(*DELIVERED_CASE_KEY).agg(
        F.max("struck_by").alias("struck_by")
    )
    return join_sparse(with_case_id(rows), latest, DELIVERED_CASE_KEY, "left").drop(
        "case_id"
    )


def read_journal(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Read the journal with an ``is_withdrawn`` flag. A withdrawal does not affect rows loaded after it."""
    withdrawals = (
        read_table(WITHDRAWALS)
        .groupBy(*DELIVERY_KEY)
        .agg(F.max("last_offer_no").alias("last_offer_no"))
    )
    rows = join_superseded_cases(
        join_lookup(read_table(JOURNAL), withdrawals, DELIVERY_KEY, "left"),
        read_table(SUPERSEDED_CASES),
    )
    is_withdrawn = expr("(offer_no <= last_offer_no OR offer_no < struck_by) IS TRUE")
    return rows.withColumn("is_withdrawn", is_withdrawn).drop(
        "last_offer_no", "struck_by"
    )
