"""Row-level lineage: how the cleaning rules treat each delivered row, to explain the resulting incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, try_element_at, when

from blotter.functions.months import parse_month
from blotter.operators.incidents import case_files, is_identifiable, has_location
from blotter.operators.outcomes import ranked_outcome
from blotter.operators.reshape import union_all
from blotter.plans.warehouse.model import open_warehouse
from blotter.sources.schemas import STREET

_CASE_RECORD_COLUMNS = (
    "crime_id",
    "force_name",
    "feed",
    "date_key",
    "lsoa_code",
    "crime_type",
    "outcome",
)


def _record_disposition() -> Column:
    """Return a record's disposition. Records with an id must already be joined to their case file."""
    is_displaced = isnotnull("crime_id") & expr(
        "(force_name, date_key, lsoa_code, crime_type, outcome) IS DISTINCT FROM"
        " (report.force_name, report.crime_date, report.lsoa_code, report.crime_type, report.last_outcome)"
    )
    report_status = (
        when(is_displaced, "displaced")
        .when(has_location(), "incident")
        .otherwise("no_location")
    )
    outcome_status = (
        when(
            ranked_outcome("date_key", "outcome")
            != try_element_at("outcomes", "force_name"),
            "superseded",
        )
        .when(
            expr("report.force_name = force_name AND report.lsoa_code IS NOT NULL"),
            "final_outcome",
        )
        .otherwise("no_incident")
    )
    return (
        when(~is_identifiable(), "no_id")
        .when(col("feed") == STREET, report_status)
        .otherwise(outcome_status)
    )


def row_fates(
    spark: SparkSession,
    folder: str,
    crime_ids: Sequence[str] | None = None,
    forces: Sequence[str] | None = None,
) -> DataFrame:
    """Return the disposition of every delivered row, optionally filtered to ``crime_ids``.

    Duplicate rows are listed once, with their count in ``copies`` and their first and last delivery. ``fate`` is:

    ``incident``       a retained report. If it has no id, each copy is a separate incident.
    ``displaced``      a report dropped in deduplication because another with the same id sorts first
    ``no_location``    a report excluded only because it has no area
    ``final_outcome``  a retained outcome
    ``superseded``     an outcome whose id and force have a later one, or one in the same month that sorts first
    ``no_incident``    a final outcome with no matching incident from the same force
    ``no_id``          a row that has no id and is not eligible for a generated one

    For feeds staged with ``index_ids`` and compacted warehouses, only row groups that may contain the ids are read.
    """
    warehouse = open_warehouse(spark, folder, forces)
    rows = warehouse.delivered_rows()
    if crime_ids is not None:
        rows = rows.filter(col("crime_id").isin(list(crime_ids)))
    records = (
        rows.withColumn("date_key", parse_month("month_text"))
        .groupBy(*_CASE_RECORD_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("delivered_on").alias("first_delivered"),
            F.max("delivered_on").alias("last_delivered"),
        )
    )
    # Exclude the many null ids from the join to avoid skew: they would all be shuffled to one task.
    has_id = isnotnull("crime_id")
    with_cases = records.join(
        case_files(rows.filter(has_id), warehouse.feeds.forces), "crime_id"
    )
    return union_all([with_cases, records.filter(~has_id)]).select(
        *records.columns, _record_disposition().alias("fate")
    )
