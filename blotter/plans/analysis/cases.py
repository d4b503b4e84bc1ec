"""Case outcome and resolution time analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from blotter.functions.measures import total
from blotter.functions.text import normalise_text
from blotter.operators.categories import with_categories
from blotter.operators.dictionaries import CRIME_TYPE
from blotter.operators.reshape import fill_missing_months, explode_variants
from blotter.plans.warehouse.model import Warehouse, open_warehouse
from blotter.plans.warehouse.reports import report

# The rank error of an approximate percentile is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 1000


def outcome_category_flow(
    spark: SparkSession, folder: str, forces: Sequence[str] | None = None
) -> DataFrame:
    """Compute the distribution of final outcome categories per force, crime category and first outcome category."""
    warehouse = open_warehouse(spark, folder, forces)
    group_keys = ("force_name", "crime_category", "first_category")
    return (
        warehouse.timeline.filter("crime_type IS NOT NULL")
        .transform(with_categories, warehouse.rules)
        .withColumnRenamed("category", "crime_category")
        .groupBy(*group_keys, "final_category")
        .agg(total("incidents").alias("incidents"))
        .withColumn(
            "share",
            col("incidents") / F.sum("incidents").over(Window.partitionBy(*group_keys)),
        )
    )


def _percentile(percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of ``gap`` among facts with a valid duration."""
    return F.min(
        expr(
            f"IF(timed > 0 AND 100 * timed_so_far >= {percent} * all_timed, gap, NULL)"
        )
    )


@report
def time_to_outcome(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the mean, median and 90th percentile of months to final outcome, per borough and category.

    Facts whose outcome date is missing or precedes the crime date are counted separately. The percentiles
    are exact and computed from a histogram of durations, which avoids sorting individual incidents.
    """
    window = Window.partitionBy("borough_name", "category")
    gap = col("gap")
    return (
        warehouse.facts_with_outcomes([CRIME_TYPE])
        .groupBy("borough_name", "category", col("months_between").alias("gap"))
        .agg(total("incidents").alias("facts"))
        .withColumn("timed", when(gap >= 0, col("facts")).otherwise(0))
        .withColumns(
            {
                "timed_so_far": F.sum("timed").over(window.orderBy("gap")),
                "all_timed": F.sum("timed").over(window),
            }
        )
        .groupBy("borough_name", "category")
        .agg(
            total("facts").alias("facts"),
            total("facts", gap.isNull()).alias("undated"),
            total("facts", gap < 0).alias("backdated"),
            total("timed").alias("timed"),
            try_divide(F.sum(gap * col("timed")), F.sum("timed")).alias("mean_months"),
            _percentile(50).alias("median_months"),
            _percentile(90).alias("p90_months"),
        )
    )


def approx_outcome_delays(
    spark: SparkSession, folder: str, forces: Sequence[str] | None = None
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of months to final outcome, per force and crime type."""
    percents = (50, 90, 99)
    estimates = percentile_approx(
        "months_between", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    # Only incidents with a source id have an outcome, so each row here represents exactly one incident.
    return (
        open_warehouse(spark, folder, forces)
        .timeline.filter("crime_type IS NOT NULL AND months_between >= 0")
        .groupBy("force_name", normalise_text("crime_type").alias("crime_type"))
        .agg(
            count("*").alias("incidents"),
            *(
                estimates[index].alias(f"p{percent}_months")
                for index, percent in enumerate(percents)
            ),
        )
    )


@report
def open_case_backlog(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count the cases opened, closed and still open per borough for every month in the calendar.

    A case is a fact with a source id. It closes in the later of its final outcome month and its opening
    month. Each case produces only two events (open and close), and the backlog is their running sum.
    """
    closing_month = when(
        isnotnull("outcome_date"), greatest("outcome_date", "crime_date")
    )
    events = explode_variants(
        [
            {"date_key": col("crime_date"), "opens": True},
            {"date_key": closing_month, "opens": False},
        ]
    )
    changes_df = (
        warehouse.facts_with_outcomes()
        .filter("source_id IS NOT NULL")
        .select("borough_name", events)
        .groupBy("borough_name", "date_key")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    monthly_df = fill_missing_months(
        changes_df, ["borough_name"], ["opened", "closed"], warehouse.calendar.months()
    )
    running_window = Window.partitionBy("borough_name").orderBy("date_key")
    return monthly_df.withColumn(
        "open_at_end", F.sum(expr("opened - closed")).over(running_window)
    )
