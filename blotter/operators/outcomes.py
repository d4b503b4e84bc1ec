"""Reduce an incident's outcome rows to its final outcome or its outcome history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    negative,
    row_number,
    struct,
    when,
)

from blotter.functions.columns import ColumnOrName, as_column
from blotter.functions.months import parse_month
from blotter.functions.text import normalise_text

OUTCOME_KEY = ("force_name", "crime_id")
OUTCOME_COLUMNS = (*OUTCOME_KEY, "outcome_date", "outcome_type", "report_count")

# Group by the id first, because Spark's sort prefix comparison uses only the first key.
OUTCOME_GROUPING = ("crime_id", "force_name")

# Month keys are negated so that later months sort first; this sorts after all of them.
_NULL_DATE_RANK = 1


def ranked_outcome(outcome_date: ColumnOrName, label: ColumnOrName) -> Column:
    """Build a sortable struct whose minimum is the final outcome.

    Orders by month descending, then by normalised label and raw label ascending. Nulls sort last.
    """
    return struct(
        coalesce(negative(outcome_date), lit(_NULL_DATE_RANK)).alias("negated_date"),
        isnull(label).alias("no_label"),
        normalise_text(label).alias("label_key"),
        as_column(label).alias("label"),
    )


def unpack_ranked_outcome(ranked: Column) -> dict[str, Column]:
    """Extract ``outcome_date`` and ``outcome_type`` from a ``ranked_outcome`` struct."""
    negated_date = ranked["negated_date"]
    return {
        "outcome_date": when(negated_date != _NULL_DATE_RANK, -negated_date),
        "outcome_type": ranked["label"],
    }


def get_final_outcomes(outcome_rows: DataFrame) -> DataFrame:
    """Return the final outcome and source row count for each force and incident id.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    derived_columns = {
        "outcome_date": parse_month("month_text"),
        "outcome_type": col("outcome"),
        "report_count": lit(1),
    }
    return combine_outcomes(
        outcome_rows.filter("crime_id IS NOT NULL").withColumns(derived_columns)
    )


def combine_outcomes(parts: DataFrame) -> DataFrame:
    """Merge the final outcomes from multiple deliveries into one per force and id."""
    return (
        parts.withColumn("ranked", ranked_outcome("outcome_date", "outcome_type"))
        .groupBy(*OUTCOME_GROUPING)
        .agg(
            F.min("ranked").alias("final"), F.sum("report_count").alias("report_count")
        )
        .withColumns(unpack_ranked_outcome(col("final")))
        .select(*OUTCOME_COLUMNS)
    )


def merge_final_outcomes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the final outcome for each id in ``incoming`` after merging it with the existing outcome.

    Both inputs are outputs of ``get_final_outcomes``. ``action`` is ``insert``, ``update``, or null if the outcome
    is unchanged; ``old_outcome_date`` and ``old_outcome_type`` hold the existing values.
    """
    before = existing.withColumnsRenamed(
        {name: f"old_{name}" for name in OUTCOME_COLUMNS if name not in OUTCOME_KEY}
    )
    is_new = isnull("old_report_count")
    old_outcome = when(~is_new, ranked_outcome("old_outcome_date", "old_outcome_type"))
    new_outcome = ranked_outcome("outcome_date", "outcome_type")
    return incoming.join(before, list(OUTCOME_KEY), "left").withColumns(
        {
            **unpack_ranked_outcome(least(old_outcome, new_outcome)),
            "report_count": expr("report_count + coalesce(old_report_count, 0)"),
            "action": when(is_new, "insert").when(new_outcome < old_outcome, "update"),
        }
    )


def build_outcome_spells(outcome_rows: DataFrame) -> DataFrame:
    """Build validity intervals (spells) for each incident's normalised outcomes, each with the next outcome.

    Keeps the alphabetically first outcome per month and starts a new spell when the outcome changes. Rows are
    deduplicated to one per month first, so an incident's window partition is bounded by its number of months.
    """
    incident_window = Window.partitionBy(*OUTCOME_KEY).orderBy("valid_from")
    return (
        outcome_rows.select(
            *OUTCOME_KEY,
            parse_month("month_text").alias("valid_from"),
            normalise_text("outcome").alias("label"),
        )
        .dropna()
        .groupBy("crime_id", "force_name", "valid_from")
        .agg(F.min("label").alias("outcome"))
        .withColumn("previous", lag("outcome").over(incident_window))
        .filter("previous IS DISTINCT FROM outcome")
        .select(
            *OUTCOME_KEY,
            row_number().over(incident_window).alias("spell_no"),
            "outcome",
            "valid_from",
            lead("valid_from").over(incident_window).alias("valid_to"),
            lead("outcome").over(incident_window).alias("next_outcome"),
        )
    )
