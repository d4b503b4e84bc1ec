"""Incident version history (SCD Type 2), with validity intervals based on delivery dates.

Rows are first aggregated to one case file per id and day, so the size of each window partition is bounded by the
number of days on which the id appears, regardless of its row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_element_at,
    when,
)

from blotter.operators.incidents import (
    CASE_KEY,
    TIMELINE_COLUMNS,
    case_files,
    has_location,
    explode_incidents,
    get_deduplicated_reports,
    with_same_force_outcome,
)
from blotter.sources.feeds import delivery_day

VERSION_COLUMNS = (*TIMELINE_COLUMNS, "version_no", "known_from", "known_to")


def build_incident_states(df: DataFrame, forces: Sequence[str]) -> DataFrame:
    """Return one timeline row per maximal interval ``[known_from, known_to)`` in which an incident was unchanged.

    An incident has no state before its first report or while its deduplicated report has no area. Same-day duplicates
    of a report without an id are counted in the ``incidents`` column of a single row, which never expires.
    """
    case_window = Window.partitionBy(*CASE_KEY).orderBy("known_from")
    final_outcomes = [
        F.min(try_element_at("outcomes", lit(force))).over(case_window)
        for force in forces
    ]
    daily_df = case_files(
        df.withColumn("known_from", delivery_day()), forces, per=["known_from"]
    )
    cumulative_df = daily_df.withColumns(
        {
            "new_rows": col("report_rows"),
            "report": F.min("report").over(case_window),
            "report_rows": F.sum("report_rows").over(case_window),
            "outcomes": map_from_arrays(lit(list(forces)), array(*final_outcomes)),
        }
    )
    has_generated_id = col("generated")
    return (
        with_same_force_outcome(get_deduplicated_reports(cumulative_df))
        .withColumn("state", when(has_location(), struct(*TIMELINE_COLUMNS)))
        .withColumn("previous", lag("state").over(case_window))
        .filter("generated OR state IS DISTINCT FROM previous")
        .withColumn(
            "known_to", when(~has_generated_id, lead("known_from").over(case_window))
        )
        .filter(has_location())
        .withColumn(
            "version_no",
            when(has_generated_id, 1).otherwise(row_number().over(case_window)),
        )
        .withColumn("incidents", when(has_generated_id, col("new_rows")).otherwise(1))
    )


def explode_incident_states(states_df: DataFrame) -> DataFrame:
    """Explode ``build_incident_states`` output to give each duplicate its own row and id, numbered by delivery date."""
    cumulative_df = states_df.withColumn("incidents", col("report_rows"))
    return explode_incidents(
        cumulative_df, already_numbered=expr("report_rows - new_rows")
    ).select(*VERSION_COLUMNS)


def is_known_on(as_of_date: Column | date) -> Column:
    """Return whether a version was valid at the end of ``as_of_date``."""
    return (col("known_from") <= as_of_date) & (
        isnull("known_to") | (col("known_to") > as_of_date)
    )


def find_overlapping_versions(versions_df: DataFrame) -> DataFrame:
    """Return versions whose validity interval is empty or overlaps the incident's next version."""
    next_from = lead("known_from").over(
        Window.partitionBy("crime_id").orderBy("known_from")
    )
    with_next_df = versions_df.withColumn("next_from", next_from)
    return with_next_df.filter(
        expr("known_to <= known_from") | is_known_on(col("next_from"))
    ).drop("next_from")
