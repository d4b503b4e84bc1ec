"""Data quality audits of the raw feeds, to run before a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from blotter.functions.measures import total
from blotter.functions.months import month_diff, month_key, parse_month
from blotter.functions.text import normalise_text, join_matching_names, trimmed_length
from blotter.operators.incidents import is_antisocial, is_identifiable
from blotter.operators.profiles import profile_columns
from blotter.operators.reshape import explode_variants
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES, STREET, feed_tables

# The content of a delivered row, excluding its id and delivery date.
_CONTENT_COLUMNS = ("month_text", "lsoa_code", "crime_type", "outcome")


def _text_statistics(field: StructField) -> dict[str, Column]:
    row_count = count("*")
    null_count = count_if(isnull(field.name))
    return {
        "row_count": row_count,
        "null_count": null_count,
        "null_share": try_divide(null_count, row_count),
        "max_length": F.max(trimmed_length(field.name)),
    }


def feed_profile(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Profile each string column of the feed and geography tables: row count, nulls and maximum length."""
    feeds = Feeds(spark, folder, forces)
    string_tables = {}
    for name in (*feed_tables(feeds.forces), "area_lookup", "boroughs"):
        table = feeds.table(name)
        string_tables[name] = table.drop(
            *(column for column, data_type in table.dtypes if data_type != "string")
        )
    return profile_columns(string_tables, _text_statistics)


def not_null_audit(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return the delivered rows that lack a required value, listing the affected columns in ``missing_columns``."""
    is_report = col("feed") == STREET
    missing_columns = join_matching_names(
        {
            "crime_id": ~is_identifiable(),
            "crime_month": is_report & isnull("month_text"),
            "outcome_month": ~is_report & isnull("month_text"),
            "lsoa_code": is_report & isnull("lsoa_code"),
            "crime_type": is_report & isnull("crime_type"),
        }
    )
    return (
        Feeds(spark, folder, forces)
        .rows()
        .withColumn("missing_columns", missing_columns)
        .filter("missing_columns != ''")
        .selectExpr(
            "table_name",
            "crime_id",
            "month_text",
            "lsoa_code",
            "crime_type",
            "delivered_on",
            "missing_columns",
        )
    )


def primary_key_audit(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Find null and duplicate ids in each feed, and ids reported by multiple forces (scope ``both_forces``).

    ``versions`` counts the distinct row contents per id: one means exact duplicates, more means a
    conflict. All scopes are computed from the same two aggregations, by content and then by id.
    """
    feeds = Feeds(spark, folder, forces)
    tables = feed_tables(feeds.forces)
    count_columns = {table: f"rows_{index}" for index, table in enumerate(tables)}
    counts_by_content = (
        feeds.rows()
        .groupBy("crime_id", *_CONTENT_COLUMNS)
        .agg(
            *(
                count_if(col("table_name") == table).alias(column)
                for table, column in count_columns.items()
            ),
            count_if(col("feed") == STREET).alias("street_rows"),
        )
    )
    scopes = {**count_columns, "both_forces": "street_rows"}
    counts_by_id = counts_by_content.groupBy("crime_id").agg(
        *(total(column).alias(column) for column in scopes.values()),
        *(
            count_if(col(column) > 0).alias(f"versions_{column}")
            for column in scopes.values()
        ),
    )
    has_id = isnotnull("crime_id")
    force_count = sum(
        (col(count_columns[f"{force}_{STREET}"]) > 0).cast("int")
        for force in feeds.forces
    )
    max_allowed_rows = when(has_id, 1).otherwise(0)
    is_violation = {
        table: col(column) > max_allowed_rows for table, column in count_columns.items()
    }
    is_violation["both_forces"] = has_id & (force_count > 1)
    checks = explode_variants(
        {
            "scope": scope,
            "row_count": col(column),
            "versions": col(f"versions_{column}"),
            "broken": is_violation[scope],
        }
        for scope, column in scopes.items()
    )
    return (
        counts_by_id.select("crime_id", checks)
        .filter("broken")
        .selectExpr("scope", "crime_id", "row_count", "versions")
    )


def idless_combinations(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Count groups of identical reports without an id by group size, to show how distinguishable they are."""
    return (
        Feeds(spark, folder, forces)
        .street()
        .filter("crime_id IS NULL")
        .groupBy("force_name", *_CONTENT_COLUMNS)
        .agg(count("*").alias("group_size"))
        .groupBy("force_name", is_antisocial().alias("antisocial"), "group_size")
        .agg(count("*").alias("combinations"), F.sum("group_size").alias("row_count"))
    )


def repeat_conflicts(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Count duplicate street ids by their conflicting columns, to measure the impact of the deduplication rule.

    ``disputed`` lists the columns that differ after normalising labels, and is empty for exact
    duplicates. A conflict in month, area or type affects which dashboard metric an incident counts towards.
    """
    columns = {
        "force_name": col("force_name"),
        "crime_date": parse_month("month_text"),
        "lsoa_code": col("lsoa_code"),
        "crime_type": normalise_text("crime_type"),
        "last_outcome": normalise_text("outcome"),
    }
    conflicts = {
        name: expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in columns
    }
    return (
        Feeds(spark, folder, forces)
        .street()
        .filter("crime_id IS NOT NULL")
        .withColumns(columns)
        .groupBy("crime_id")
        .agg(
            count("*").alias("reports"),
            join_matching_names(conflicts).alias("disputed"),
        )
        .filter("reports > 1")
        .groupBy("disputed")
        .agg(
            count("*").alias("ids"),
            F.sum("reports").alias("row_count"),
            F.max("reports").alias("most_rows"),
        )
    )


def delivery_completeness(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return the cumulative share of each feed's rows by delivery lag, to show when a month's data is reliable.

    ``lag_months`` runs from a row's event month to its delivery month. Rows without a parseable month are excluded.
    """
    feed_window = Window.partitionBy("table_name")
    share_arrived = F.sum("row_count").over(feed_window.orderBy("lag_months")) / F.sum(
        "row_count"
    ).over(feed_window)
    return (
        Feeds(spark, folder, forces)
        .rows()
        .withColumn("date_key", parse_month("month_text"))
        .groupBy(
            "table_name",
            month_diff("date_key", month_key("delivered_on")).alias("lag_months"),
        )
        .agg(count("date_key").alias("row_count"))
        .filter("row_count > 0")
        .withColumn("share_arrived", share_arrived)
    )
