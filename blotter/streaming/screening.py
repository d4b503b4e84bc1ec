"""Keeping files that are sent again out of a stream, which by itself recognises a file only by its name."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from blotter.functions.keys import row_checksum
from blotter.operators.joins import join_lookup
from blotter.plans.incremental.deliveries import Merge
from blotter.plans.incremental.receipts import (
    LOADED,
    REFUSED,
    mark_files_loaded,
    build_receipts,
    classify_files,
)
from blotter.sources.feeds import delivery_day
from blotter.sources.scratch import passing_snapshots
from blotter.sources.store import Transaction

log = logging.getLogger(__name__)

FILE_METADATA_COLUMNS = ("file", "checksum")


def with_file_metadata(raw: DataFrame) -> DataFrame:
    """Add to the rows of a raw table the ``file`` that each came in, and its ``checksum``."""
    return raw.withColumns(
        dict(
            zip(FILE_METADATA_COLUMNS, (input_file_name(), row_checksum(*raw.columns)))
        )
    )


def merge_screened(
    transaction: Transaction, rows: DataFrame, merge: Merge, receipts: str
) -> None:
    """Merge those files of a batch that repeat no earlier rows, and add all of them to the table ``receipts``.

    The receipts are published with the rows, so a batch that is run again after a failure is judged the same way.
    """
    offer_no = transaction.store.next_batch(receipts)
    with passing_snapshots(rows.sparkSession) as snapshot:
        content = F.sum("checksum").alias("checksum"), count("*").alias("row_count")
        parts = snapshot(
            rows.groupBy("table_name", "file", delivery_day()).agg(*content)
        )
        files = parts.selectExpr("table_name", "file", "NULL AS version").distinct()
        if receipts not in transaction:
            transaction.create(
                receipts,
                build_receipts(mark_files_loaded(parts, files), offer_no).schema,
            )
        earlier = transaction.read(receipts)
        issued = snapshot(
            build_receipts(classify_files(parts, files, earlier), offer_no)
        )
        transaction.replace(receipts, earlier.unionByName(issued).hint("rebalance"))
        transaction.mark_applied(receipts, offer_no)

        if refused := issued.filter(col("status") == REFUSED).first():
            log.warning(
                "Files that partly repeat loaded rows are refused, such as %s",
                refused.file,
            )
        loaded = issued.filter(col("status") == LOADED)
        merge(
            transaction,
            join_lookup(rows, loaded, ["table_name", "file"], "left_semi").drop(
                *FILE_METADATA_COLUMNS
            ),
        )
