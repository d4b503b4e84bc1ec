"""Join fan-out audits for the raw street and outcome feeds, computed from key counts without running the join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
)

from blotter.functions.measures import total
from blotter.operators.reshape import add_group_placeholders
from blotter.plans.warehouse.model import open_warehouse
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES, STREET


def count_rows_per_id(df: DataFrame) -> DataFrame:
    """Count ``street_rows`` and ``outcome_rows`` per force and id. Null ids form one group per force."""
    is_street_row = col("feed") == STREET
    return df.groupBy("crime_id", "force_name").agg(
        count_if(is_street_row).alias("street_rows"),
        count_if(~is_street_row).alias("outcome_rows"),
    )


def join_fanout_audit(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return ids that would not produce exactly one row in a left join of the raw street and outcome feeds.

    Street rows with a null id are listed as one group per force, with a ``joined_count`` of 0.
    """
    return (
        count_rows_per_id(Feeds(spark, folder, forces).rows())
        .filter("street_rows > 0")
        .selectExpr(
            "force_name",
            "crime_id",
            "street_rows",
            "IF(crime_id IS NULL, 0, outcome_rows) AS outcome_rows",
            "IF(crime_id IS NULL, 0, street_rows * greatest(outcome_rows, 1)) AS joined_count",
        )
        .filter("joined_count != 1")
    )


def join_row_balance(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Reconcile input and output row counts for the join of each force's street and outcome feeds."""
    feeds = Feeds(spark, folder, forces)
    has_id = isnotnull("crime_id")
    is_matched = has_id & expr("street_rows > 0 AND outcome_rows > 0")
    inner_join_rows = total(expr("street_rows * outcome_rows"), is_matched)
    return (
        add_group_placeholders(
            count_rows_per_id(feeds.rows()),
            [{"force_name": force} for force in feeds.forces],
        )
        .groupBy("force_name")
        .agg(
            total("street_rows").alias("street_rows"),
            total("street_rows", ~has_id).alias("null_id_rows"),
            total("street_rows", has_id & ~is_matched).alias("unmatched_rows"),
            total("street_rows", is_matched).alias("matched_rows"),
            inner_join_rows.alias("inner_join_rows"),
            (inner_join_rows + total("street_rows", ~is_matched)).alias(
                "left_join_rows"
            ),
            total("outcome_rows").alias("outcome_rows"),
            total("outcome_rows", ~is_matched).alias("orphan_outcome_rows"),
        )
    )


def incident_lookup(
    spark: SparkSession,
    folder: str,
    crime_id: str | None = None,
    forces: Sequence[str] | None = None,
) -> DataFrame:
    """Return all delivered rows for an incident, to help debug join fan-out.

    If ``crime_id`` is omitted, use each force's reported incident with the most outcome rows. For feeds staged
    with ``index_ids`` and for compacted warehouses, only row groups that may contain the id are read.
    """
    delivered_df = open_warehouse(spark, folder, forces).delivered_rows()
    if crime_id is None:
        top_incidents_df = (
            count_rows_per_id(delivered_df.filter("crime_id IS NOT NULL"))
            .filter("street_rows > 0 AND outcome_rows > 0")
            .groupBy("force_name")
            .agg(min_by("crime_id", struct(negative("outcome_rows"), "crime_id")))
        )
        # Collect one id per force so that the second scan can skip row groups via predicate pushdown.
        predicate = lit(False)
        for force, top_crime_id in top_incidents_df.collect():
            predicate |= (col("force_name") == force) & (
                col("crime_id") == top_crime_id
            )
    else:
        predicate = col("crime_id") == crime_id
    return delivered_df.filter(predicate).selectExpr(
        "force_name",
        "crime_id",
        "feed",
        "month_text",
        "lsoa_code",
        "crime_type",
        "outcome",
        "delivered_on",
    )
