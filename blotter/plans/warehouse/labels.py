"""Build the crime type and outcome dictionaries, and categorise their labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from blotter.functions.measures import total
from blotter.functions.text import normalise_text
from blotter.operators.categories import (
    LEGACY_ID_LISTS,
    IdLists,
    categorise_labels,
    category_by_id,
    category_id,
)
from blotter.operators.dictionaries import (
    LABEL_KINDS,
    extend_dictionaries,
    unpivot_labels,
    reserved_entries,
)
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import union_all
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    open_warehouse,
    read_dictionaries,
    open_standalone_store,
)
from blotter.plans.warehouse.tables import DICTIONARIES
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.scratch import passing_snapshots
from blotter.sources.store import Transaction


def write_dictionaries(transaction: Transaction, entries: DataFrame) -> DataFrame:
    """Write the three dictionary tables in one pass and return their stored entries."""
    target_table = coalesce(
        *(when(col("label_kind") == kind, name) for kind, name in DICTIONARIES.items())
    )
    transaction.split(
        entries,
        target_table,
        dict.fromkeys(DICTIONARIES.values(), ("label_id", "label")),
    )
    return read_dictionaries(transaction.read)


def merge_labels(
    transaction: Transaction, timeline: DataFrame, afresh: bool = False
) -> DataFrame:
    """Add a timeline's new labels to the stored dictionaries, rebuilding them if any is missing or ``afresh`` is set."""
    spark = transaction.store.spark
    needs_rebuild = afresh or not all(
        table in transaction for table in DICTIONARIES.values()
    )
    base_entries = (
        reserved_entries(spark)
        if needs_rebuild
        else read_dictionaries(transaction.read)
    )
    with passing_snapshots(spark) as materialize:
        return write_dictionaries(
            transaction, extend_dictionaries(base_entries, timeline, materialize)
        )


def label_dictionaries(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
) -> DataFrame:
    """Load the dictionaries of crime types, first outcomes and final outcomes across all forces."""
    with open_standalone_store(spark, output_dir).transaction() as transaction:
        return merge_labels(
            transaction,
            DerivedWarehouse(Feeds(spark, folder, forces)).timeline,
            afresh=True,
        )


def dictionary_extend(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    first_force: str = "city",
    new_force: str = "metro",
) -> DataFrame:
    """Store the first force's dictionaries, then add a new force's labels without changing existing ids.

    ``is_new`` marks the entries that the new force added in this run.
    """
    store = open_standalone_store(spark, output_dir)
    timeline = DerivedWarehouse(Feeds(spark, folder, (first_force, new_force))).timeline
    versions = []
    with passing_snapshots(spark) as materialize:
        labels = materialize(timeline.select("force_name", *LABEL_KINDS).distinct())
        for force in (first_force, new_force):
            with store.transaction() as transaction:
                versions.append(
                    merge_labels(transaction, labels.filter(col("force_name") == force))
                )
    before, after = versions
    existing_ids = before.selectExpr("label_kind", "label_id", "false AS is_new")
    return after.join(existing_ids, ["label_kind", "label_id"], "left").fillna(
        True, "is_new"
    )


def _count_label_usage(timeline: DataFrame, extra_labels: DataFrame) -> DataFrame:
    """Count ``incidents`` per normalised label, including ``extra_labels`` that are absent from the timeline."""
    labels = union_all([unpivot_labels(timeline, "incidents"), extra_labels])
    return labels.groupBy("label_kind", normalise_text("label").alias("label_key")).agg(
        total("incidents").alias("incidents")
    )


def label_categories(
    spark: SparkSession, folder: str, forces: Sequence[str] | None = None
) -> DataFrame:
    """Return each label's category under the analyst-defined rules, with its incident count."""
    warehouse = open_warehouse(spark, folder, forces)
    categorised = categorise_labels(
        _count_label_usage(warehouse.timeline, reserved_entries(spark)), warehouse.rules
    )
    return categorised.select(
        "label_kind",
        "label_key",
        category_id().alias("category_id"),
        "category",
        "incidents",
    )


def label_rule_audit(
    spark: SparkSession, folder: str, forces: Sequence[str] | None = None
) -> DataFrame:
    """Return the status of each analyst-defined rule and the incident count for its label.

    A rule is ``invalid`` if it names an unknown kind or category, ``overridden`` if its label is
    assigned another category, ``unused`` if no incident has the label, and otherwise ``applied``.
    A misspelt rule is easy to miss, because the intended label silently falls back to the default category.
    """
    warehouse = open_warehouse(spark, folder, forces)
    raw_rules = warehouse.feeds.table("label_rules")
    usage = _count_label_usage(
        warehouse.timeline, raw_rules.selectExpr("label_kind", "label_text AS label")
    )
    categorised = categorise_labels(usage, warehouse.rules).withColumnRenamed(
        "category", "in_effect"
    )
    status = (
        when(~col("label_kind").isin(*LABEL_KINDS) | (category_id() == 0), "invalid")
        .when(expr("category != in_effect"), "overridden")
        .when(expr("incidents = 0"), "unused")
        .otherwise("applied")
    )
    rules = join_lookup(
        categorised,
        raw_rules.withColumn("label_key", normalise_text("label_text")),
        ["label_kind", "label_key"],
    )
    return rules.select(
        "label_kind", "label_text", "category", status.alias("status"), "incidents"
    )


def categories_by_id_lists(
    spark: SparkSession,
    folder: str,
    id_lists: IdLists = LEGACY_ID_LISTS,
    forces: Sequence[str] | None = None,
) -> DataFrame:
    """Categorise dictionary entries by fixed id lists, and flag whether the label-based rules agree.

    Id lists are valid only for the dictionary they were written against, so run this check before
    relying on a dashboard that still uses them. To make the marts follow the lists, save the
    result's kinds, labels and categories as the ``label_rules``.
    """
    warehouse = open_warehouse(spark, folder, forces)
    entries = categorise_labels(
        warehouse.dictionaries.withColumn("label_key", normalise_text("label")),
        warehouse.rules,
    )
    return entries.withColumn("listed", category_by_id(id_lists)).selectExpr(
        "label_kind",
        "label_id",
        "label",
        "listed AS category",
        "listed = category AS agrees",
    )
