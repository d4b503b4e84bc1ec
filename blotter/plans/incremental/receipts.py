"""Ingestion receipts: an audit log of every file submitted to a table, with its content fingerprints and load status.

An *offer* is a set of files submitted together. A *part* is the rows of a file that share a delivery day. A part is
*known* (a duplicate) if its feed has already ingested the same rows, with the same multiplicity and in any order.
Deduplication is content-based, so it does not depend on file names or on what happened to the earlier files.
Checksums are additive, so a day is also recognised when it is redelivered split across different files. When
identical parts are submitted together, all but one are marked as known.

There is one receipt per offer, file and part. An empty file gets a single receipt with a null delivery day.

``checksum``, ``row_count``  the part's content fingerprint
``is_known``                 whether the part duplicates earlier rows
``status``                   the file's status: ``loaded`` if no part was known, ``resent`` if all were, and otherwise
                             ``refused``, or ``extended`` if the new parts were ingested
``version``                  the file's size and timestamp, used to skip reading it once it ``is_finished``
``is_withdrawn``             whether the delivery was rolled back
``is_superseded``            whether a correction replaced the part. It stays known, so it cannot be reingested.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from blotter.functions.keys import group_checksum
from blotter.functions.measures import total
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import union_all
from blotter.sources.feeds import FileSubsetFeeds, Feeds, delivery_day
from blotter.sources.schemas import OUTCOME, STREET
from blotter.sources.scratch import snapshot

LOADED = "loaded"
RESENT = "resent"
REFUSED = "refused"
EXTENDED = "extended"

_FILE = ["table_name", "file"]
_DAY = ["table_name", "delivered_on"]
_CONTENT = ["checksum", "row_count"]
RECEIPT_KEY = [*_FILE, "delivered_on"]


class RewrittenDelivery(ValueError):
    """Raised when a delivery mixes already ingested rows with new rows and the two cannot be separated."""


def should_ingest() -> Column:
    """Return a predicate matching the classified parts whose rows should be ingested."""
    return (
        col("status").isin(LOADED, EXTENDED) & ~col("is_known") & (col("row_count") > 0)
    )


def fingerprint_parts(rows: DataFrame, table: str, file_col: Column) -> DataFrame:
    """Compute the checksum and row count of each part of a raw table."""
    parts = rows.groupBy(
        lit(table).alias("table_name"), file_col.alias("file"), delivery_day()
    )
    return parts.agg(
        group_checksum(*rows.columns).alias("checksum"), count("*").alias("row_count")
    )


def _with_empty_files(parts: DataFrame, files: DataFrame) -> DataFrame:
    return files.join(parts, _FILE, "left").fillna(0, "row_count")


def _combined_fingerprint(
    partition_cols: Sequence[str] | None = None, only: Column | None = None
) -> Column:
    """Sum part fingerprints, over a window if ``partition_cols`` is given and as an aggregate otherwise."""
    sums = [
        F.sum(column if only is None else when(only, col(column)))
        for column in _CONTENT
    ]
    return concat_ws(
        " ",
        *(
            expr.over(Window.partitionBy(*partition_cols)) if partition_cols else expr
            for expr in sums
        ),
    )


def _flag_duplicate_parts(classified: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if a part is known or a higher-priority file contains an identical part."""
    file_window = Window.partitionBy(*_FILE)
    priority = struct(
        bool_or("is_known").over(file_window),
        -F.sum("row_count").over(file_window),
        "file",
    )
    is_lower_priority = col("claim") != F.min("claim").over(
        Window.partitionBy(*_DAY, *_CONTENT)
    )
    is_duplicate = col("is_known") | is_lower_priority & (col("row_count") > 0)
    return (
        classified.withColumn("claim", priority)
        .withColumn("is_repeat", is_duplicate)
        .drop("claim")
    )


def classify_files(
    parts: DataFrame,
    files: DataFrame,
    receipts: DataFrame,
    are_cut_freely: bool = False,
) -> DataFrame:
    """Return the parts of the submitted ``files``, each with an ``is_known`` flag and its file's ``status``.

    A part that appears in several files is new in only one. Files without known parts take priority, then the file
    with the most rows, then the first by name. Set ``are_cut_freely`` if the files are arbitrary splits of one table.
    Such files may share a small part by chance, so it counts as a duplicate only in a file that has no new parts.
    """
    ingested = receipts.filter(
        should_ingest() & (~col("is_withdrawn") | col("is_superseded"))
    )
    fingerprints = ingested.rollup(*_DAY, "is_superseded", "offer_no", "file").agg(
        _combined_fingerprint().alias("content")
    )
    known = fingerprints.select(*_DAY, "content").distinct()

    def mark_known(df: DataFrame, fingerprint: Column) -> DataFrame:
        joined = df.withColumn("content", fingerprint).join(
            known.selectExpr("*", "true AS found"), known.columns, "left"
        )
        return joined.withColumn(
            "is_known", F.expr("is_known OR found IS NOT NULL")
        ).drop("content", "found")

    fingerprint_window = Window.partitionBy("table_name", "of_file")
    classified = _with_empty_files(parts, files).withColumn(
        "of_file", _combined_fingerprint(_FILE)
    )
    classified = classified.withColumn(
        "is_known",
        (col("file") > F.min("file").over(fingerprint_window)) & (col("row_count") > 0),
    )
    classified = mark_known(
        classified.drop("of_file"), _combined_fingerprint(_DAY, only=~col("is_known"))
    )
    classified = _flag_duplicate_parts(
        mark_known(classified, concat_ws(" ", *_CONTENT))
    )
    is_duplicate = (
        bool_and("is_repeat").over(Window.partitionBy(*_FILE))
        if are_cut_freely
        else col("is_repeat")
    )
    classified = classified.withColumn("is_known", col("is_known") | is_duplicate).drop(
        "is_repeat"
    )
    all_known, any_known = (
        agg_fn("is_known").over(Window.partitionBy(*_FILE))
        for agg_fn in (bool_and, bool_or)
    )
    return classified.withColumn(
        "status", when(all_known, RESENT).when(any_known, REFUSED).otherwise(LOADED)
    )


def mark_extended_files(classified: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reclassify a refused file as ``extended`` if all its new parts fall on days not yet loaded for its feed.

    A file that duplicates some days but differs on another loaded day stays refused, as it could double-count that day.
    """
    loaded_days = (
        receipts.filter(should_ingest() & ~col("is_withdrawn"))
        .selectExpr(*_DAY, "true AS has_day")
        .distinct()
    )
    is_conflict_free = bool_and(col("is_known") | isnull("has_day")).over(
        Window.partitionBy(*_FILE)
    )
    status = when((col("status") == REFUSED) & is_conflict_free, EXTENDED).otherwise(
        col("status")
    )
    return (
        classified.join(loaded_days, _DAY, "left")
        .withColumn("status", status)
        .drop("has_day")
    )


def mark_files_loaded(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Return parts in the same format as ``classify_files``, with every file marked as ``loaded``."""
    return _with_empty_files(parts, files).withColumns(
        {"is_known": lit(False), "status": lit(LOADED)}
    )


def build_receipts(
    classified: DataFrame, offer_no: int, is_finished: Column | bool = True
) -> DataFrame:
    """Convert classified parts to the receipts table schema."""
    flags = {"is_finished": is_finished, "is_withdrawn": False, "is_superseded": False}
    flag_cols = [lit(value).alias(name) for name, value in flags.items()]
    part_cols = (
        *RECEIPT_KEY,
        *_CONTENT,
        "is_known",
        "status",
        col("version").cast("long"),
    )
    return classified.select(lit(offer_no).alias("offer_no"), *part_cols, *flag_cols)


def build_deduplicated_receipts(
    parts: DataFrame, files: DataFrame, offer_no: int
) -> DataFrame:
    """Build receipts that deduplicate files within the offer only, ignoring earlier loads."""
    empty_receipts = build_receipts(mark_files_loaded(parts, files), 0).limit(0)
    return build_receipts(
        classify_files(parts, files, empty_receipts, are_cut_freely=True), offer_no
    )


def compute_daily_fingerprints(receipts: DataFrame) -> DataFrame:
    """Compute the combined ``content`` fingerprint of the ingested, non-withdrawn parts for each feed and day."""
    return (
        receipts.filter(should_ingest() & ~col("is_withdrawn"))
        .groupBy(*_DAY)
        .agg(_combined_fingerprint().alias("content"))
    )


def mark_withdrawn(receipts: DataFrame, condition: Column) -> DataFrame:
    """Mark the receipts matching ``condition`` as withdrawn so that their rows can be loaded again."""
    condition = condition.eqNullSafe(True)
    return receipts.withColumns(
        {
            "is_withdrawn": col("is_withdrawn") | condition,
            "is_superseded": col("is_superseded") & ~condition,
        }
    )


def supersede(receipts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Append the correction receipts and mark the active receipts for the same feed and day as superseded."""
    corrected_days = compute_daily_fingerprints(corrections)
    is_replaced = isnotnull("content") & ~col("is_withdrawn")
    updated_flags = {
        name: col(name) | is_replaced for name in ("is_withdrawn", "is_superseded")
    }
    return (
        join_lookup(receipts, corrected_days, _DAY, "left")
        .withColumns(updated_flags)[receipts.columns]
        .unionByName(corrections)
    )


def summarize_file_receipts(receipts: DataFrame) -> DataFrame:
    """Return one row per offer and file with its ``status``, ``row_count``, ``known_rows`` and ``repeated_days``."""
    repeated_days = sort_array(collect_list(when(col("is_known"), col("delivered_on"))))
    return receipts.groupBy("offer_no", *_FILE, "status").agg(
        total("row_count").alias("row_count"),
        total("row_count", col("is_known")).alias("known_rows"),
        repeated_days.alias("repeated_days"),
    )


def _get_available_feeds(feeds: Feeds, kinds: Sequence[str]) -> list[str]:
    """Return the names of the feeds that exist, or all names if none do, as a delivery must contain at least one."""
    feed_names = [f"{force}_{kind}" for force in feeds.forces for kind in kinds]
    return list(filter(feeds.has_table, feed_names)) or feed_names


def _fingerprint_files(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    return union_all(
        fingerprint_parts(feeds.table(name), name, input_file_name())
        for name in feed_names
    )


def fingerprint_initial_load(
    feeds: Feeds, kinds: Sequence[str] = (STREET, OUTCOME)
) -> DataFrame:
    """Fingerprint the parts of an initial load, which ingests its feeds in full."""
    feed_names = _get_available_feeds(feeds, kinds)
    return mark_files_loaded(
        _fingerprint_files(feeds, feed_names), feeds.files(feed_names)
    )


def deduplicate_initial_load(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """Return the classified parts of an initial load, and its ``Feeds.rows`` excluding rows from duplicate files."""
    feed_names = _get_available_feeds(feeds, (STREET, OUTCOME))
    parts = snapshot(_fingerprint_files(feeds, feed_names))
    files = feeds.files(feed_names)
    empty_receipts = build_receipts(mark_files_loaded(parts, files), 0).limit(0)
    classified = snapshot(
        classify_files(parts, files, empty_receipts, are_cut_freely=True)
    )
    rows = feeds.rows()
    duplicates = classified.filter(col("status") == RESENT)
    return (
        classified,
        join_lookup(
            rows.withColumn("file", input_file_name()), duplicates, _FILE, "left_anti"
        )[rows.columns],
    )


def classify_folder_files(
    feeds: Feeds, kinds: Sequence[str], receipts: DataFrame
) -> tuple[Feeds, DataFrame] | None:
    """Return a folder's pending files and their parts that have no receipt yet, or ``None`` if no files are pending.

    A feed may be a single file that is appended to, so a file is ``extended`` rather than refused if all its new parts
    fall on new days. A part is flagged ``is_unclear`` if it could duplicate rows: it differs from what was ingested for
    its day, and either its file duplicates other days or an earlier version of that file already contained the day.
    """
    feed_names = _get_available_feeds(feeds, kinds)
    pending_files = feeds.files(feed_names).join(
        receipts.filter("is_finished"), [*_FILE, "version"], "left_anti"
    )
    files_by_table = (
        pending_files.groupBy("table_name").agg(collect_list("file")).collect()
    )
    if not files_by_table:
        return None
    pending_feeds = FileSubsetFeeds(
        feeds, {table: list(map(unquote, uris)) for table, uris in files_by_table}
    )

    active_receipts = receipts.filter((col("status") != REFUSED) & ~col("is_withdrawn"))
    versions = active_receipts.groupBy(*RECEIPT_KEY).agg(
        collect_set("version").alias("versions")
    )
    loaded_days = active_receipts.selectExpr(*_DAY, "true AS has_day").distinct()
    classified = classify_files(
        _fingerprint_files(pending_feeds, feed_names),
        pending_files,
        receipts,
        are_cut_freely=True,
    )
    classified = classified.join(versions, RECEIPT_KEY, "left").join(
        loaded_days, _DAY, "left"
    )
    # Skip parts already recorded for this file version, as a run may have stopped between two batches of one file.
    classified = classified.filter("array_contains(versions, version) IS NOT TRUE")

    all_known, any_known = (
        agg_fn("is_known").over(Window.partitionBy(*_FILE))
        for agg_fn in (bool_and, bool_or)
    )
    is_ambiguous = ~col("is_known") & (
        isnotnull("versions") | isnotnull("has_day") & any_known
    )
    status = when(all_known, RESENT).when(any_known, EXTENDED).otherwise(LOADED)
    return pending_feeds, classified.withColumns(
        {"is_unclear": is_ambiguous, "status": status}
    ).drop("versions", "has_day")
