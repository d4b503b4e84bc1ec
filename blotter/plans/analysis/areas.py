"""Hotspot and spike detection for census areas. Windows run over pre-aggregated area counts, never incident rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from blotter.functions.measures import total
from blotter.functions.months import month_diff, month_index
from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.marts import category_totals
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report


@report
def area_hotspots(
    spark: SparkSession, warehouse: Warehouse, places: int = 10
) -> DataFrame:
    """Return the top areas by fact count per borough-year, with their share of its total and main crime category."""
    borough_year_window = Window.partitionBy("borough_name", "year")
    max_count = greatest(*CATEGORY_COLUMNS.values())
    main_category = coalesce(
        *(
            when(col(column) == max_count, name)
            for name, column in sorted(CATEGORY_COLUMNS.items())
        )
    )
    return (
        warehouse.categorised_facts()
        .groupBy("borough_name", "year", "lsoa_code")
        .agg(total("incidents").alias("facts"), *category_totals())
        .select(
            "borough_name",
            "year",
            row_number()
            .over(borough_year_window.orderBy(desc("facts"), "lsoa_code"))
            .alias("place"),
            "lsoa_code",
            "facts",
            (col("facts") / F.sum("facts").over(borough_year_window)).alias("share"),
            main_category.alias("main_category"),
        )
        .filter(col("place") <= places)
    )


@report
def area_spikes(
    spark: SparkSession, warehouse: Warehouse, min_facts: int = 5, min_lift: float = 3.0
) -> DataFrame:
    """Return area-months with at least ``min_facts`` facts and ``min_lift`` times the area's prior 12-month mean.

    The first year of the calendar is excluded because it has no prior year to compare with.
    """
    prior_year_window = (
        Window.partitionBy("lsoa_code")
        .orderBy(month_index("crime_date"))
        .rangeBetween(-12, -1)
    )
    annualised_count = 12 * col("facts")
    return (
        warehouse.facts()
        .groupBy("lsoa_code", "crime_date", "borough_name")
        .agg(total("incidents").alias("facts"))
        .withColumn(
            "prior_facts", coalesce(F.sum("facts").over(prior_year_window), lit(0))
        )
        .filter(month_diff(lit(warehouse.calendar.first), "crime_date") >= 12)
        .filter(
            (col("facts") >= min_facts)
            & (annualised_count >= min_lift * col("prior_facts"))
        )
        .withColumn("lift", try_divide(annualised_count, "prior_facts"))
    )
