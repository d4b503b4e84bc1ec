"""Dictionary encoding of crime types and outcomes. Labels with the same normalised text share an integer id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from blotter.functions.text import normalise_text
from blotter.operators.incidents import NO_OUTCOME
from blotter.operators.joins import join_lookup
from blotter.operators.numbering import assign_sequence_numbers
from blotter.operators.reshape import create_literal_df, union_all
from blotter.sources.scratch import Materializer, snapshot

# Each label kind is named after the timeline column that holds it.
CRIME_TYPE = "crime_type"
OUTCOME_KINDS = ("first_outcome", "final_outcome")
LABEL_KINDS = (CRIME_TYPE, *OUTCOME_KINDS)

NO_OUTCOME_ID = 0


def reserved_entries(spark: SparkSession) -> DataFrame:
    """Return the initial dictionary entries for an empty warehouse, reserving id 0 for a missing outcome."""
    entries = [
        {"label_kind": kind, "label_id": NO_OUTCOME_ID, "label": NO_OUTCOME}
        for kind in OUTCOME_KINDS
    ]
    return create_literal_df(spark, entries)


def unpivot_labels(timeline: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the timeline's label columns into ``label_kind`` and ``label``, dropping null labels."""
    return timeline.unpivot(
        list(id_cols), list(LABEL_KINDS), "label_kind", "label"
    ).filter("label IS NOT NULL")


def extend_dictionaries(
    existing: DataFrame, timeline: DataFrame, keep: Materializer = snapshot
) -> DataFrame:
    """Append the timeline's new labels to the dictionaries, leaving existing entries unchanged.

    New labels are numbered in normalised text order and use their lexicographically smallest variant, so ids do not
    depend on row order. Distinct labels are materialized with ``keep`` and numbered by range to handle any cardinality.
    """
    canonical_label = coalesce(
        F.min(when(isnotnull("label_id"), col("label"))), F.min("label")
    )
    entries = (
        union_all([existing, unpivot_labels(timeline).distinct()])
        .groupBy("label_kind", normalise_text("label").alias("label_key"))
        .agg(F.min("label_id").alias("label_id"), canonical_label.alias("label"))
    )
    return assign_sequence_numbers(
        entries, "label_id", "label_kind", "label_key", keep
    ).drop("label_key")


def build_dictionaries(timeline: DataFrame, keep: Materializer = snapshot) -> DataFrame:
    """Build the three dictionaries from a timeline: ``label_kind``, ``label_id`` (assigned from 1) and ``label``."""
    return extend_dictionaries(reserved_entries(timeline.sparkSession), timeline, keep)


def _select_dictionary(dictionaries: DataFrame, kind: str) -> DataFrame:
    return dictionaries.filter(col("label_kind") == kind).withColumnRenamed(
        "label_id", f"{kind}_id"
    )


def encode_labels(timeline: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``<kind>_id`` for each label. Rows with an unknown or null crime type are dropped; unknown outcomes get 0."""
    for kind in LABEL_KINDS:
        ids = _select_dictionary(dictionaries, kind).select(
            normalise_text("label").alias("label_key"), f"{kind}_id"
        )
        how = "inner" if kind == CRIME_TYPE else "left"
        timeline = join_lookup(
            timeline.withColumn("label_key", normalise_text(kind)),
            ids,
            "label_key",
            how,
        ).drop("label_key")
    return timeline.fillna(NO_OUTCOME_ID, [f"{kind}_id" for kind in OUTCOME_KINDS])


def labels_by_id(dictionaries: DataFrame, kind: str) -> DataFrame:
    """Return a lookup table from ``<kind>_id`` to ``<kind>`` for joining to encoded rows."""
    return _select_dictionary(dictionaries, kind).selectExpr(
        f"{kind}_id", f"label AS {kind}"
    )


def canonicalise_labels(timeline: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace spelling variants in the three label columns with their canonical dictionary labels."""
    for kind in LABEL_KINDS:
        canonical_labels = _select_dictionary(dictionaries, kind).select(
            normalise_text("label").alias(kind), "label"
        )
        joined = join_lookup(
            timeline.withColumn(kind, normalise_text(kind)),
            canonical_labels,
            kind,
            "left",
        )
        timeline = joined.drop(kind).withColumnRenamed("label", kind)
    return timeline
