"""Comparisons across boroughs and over time."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    rank,
    stddev_pop,
    try_divide,
    when,
)

from blotter.functions.measures import relative_change, total
from blotter.functions.months import month_diff, season_of
from blotter.functions.text import normalise_text
from blotter.operators.dictionaries import LABEL_KINDS
from blotter.operators.marts import (
    OUTCOME_COUNTS,
    build_monthly_category_counts,
    outcome_totals,
    unpivot_rates,
)
from blotter.operators.reshape import explode_variants
from blotter.operators.weather import MEASURES
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report


@report
def borough_league_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rank boroughs yearly by the share of facts ending in a warning or penalty, with year-over-year rank changes."""
    prior_year_window = (
        Window.partitionBy("borough_name").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        warehouse.decided_facts()
        .groupBy("borough_name", "year")
        .agg(*outcome_totals())
        .selectExpr(
            "borough_name", "year", "facts", "warnings + penalties AS successes"
        )
        .withColumn("success_ratio", expr("successes / facts"))
        .withColumn(
            "year_rank",
            rank().over(Window.partitionBy("year").orderBy(desc("success_ratio"))),
        )
        .withColumn(
            "places_gained",
            F.max("year_rank").over(prior_year_window) - col("year_rank"),
        )
    )


@report
def mix_adjusted_efficiency(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare each borough's yearly successes (warnings and penalties) with the number expected for its crime mix.

    A crime type's baseline is its success rate across all boroughs that year; an index above 1 exceeds the baseline.
    """
    year_type_window = Window.partitionBy("year", "type_key")
    return (
        warehouse.decided_facts()
        .groupBy("borough_name", "year", normalise_text("crime_type").alias("type_key"))
        .agg(*outcome_totals())
        .withColumn("successes", expr("warnings + penalties"))
        .withColumn(
            "norm",
            F.sum("successes").over(year_type_window)
            / F.sum("facts").over(year_type_window),
        )
        .groupBy("borough_name", "year")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("successes").alias("successes"),
            F.sum(expr("facts * norm")).alias("expected_successes"),
        )
        .withColumn("efficiency_index", try_divide("successes", "expected_successes"))
    )


@report
def season_cube(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build a cube of fact counts, distinct area counts and outcome ratios by borough, year, season and category.

    Null dimensions mark subtotals. Facts are pre-aggregated per area before the grouping sets expand the rows. Each
    area is in one borough, so distinct area counts are additive and boroughs are rolled up last, on the fewest rows.
    """
    dims = ("year", "season", "category")
    area_keys = ("lsoa_code", "borough_name")
    grouping_sets = [
        [*area_keys, *subset]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    sums = [F.sum(column).alias(column) for column in OUTCOME_COUNTS]
    return (
        warehouse.decided_facts(LABEL_KINDS)
        .withColumn("season", season_of("crime_date"))
        .groupBy(*area_keys, *dims)
        .agg(*outcome_totals())
        .groupingSets(grouping_sets, *area_keys, *dims)
        .agg(*sums)
        .groupBy("borough_name", *dims)
        .agg(count("*").alias("areas"), *sums)
        .groupingSets([["borough_name", *dims], list(dims)], "borough_name", *dims)
        .agg(total("areas").alias("areas"), *sums)
        .selectExpr(
            "borough_name",
            *dims,
            "facts",
            "areas",
            "warnings / facts AS warning_ratio",
            "penalties / facts AS penalty_ratio",
        )
    )


@report
def trailing_year_change(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare trailing 12-month totals per borough and category with the prior 12 months to remove seasonality.

    The series run from the calendar's twelfth month to the latest month with any facts.
    """
    series_window = Window.partitionBy("category", "borough_name").orderBy("date_key")
    has_full_year = month_diff(lit(warehouse.calendar.first), "date_key") >= 11
    latest_month = F.max(when(col("all_facts") > 0, col("date_key"))).over(
        Window.partitionBy("category")
    )
    return (
        build_monthly_category_counts(
            warehouse.categorised_facts(), warehouse.calendar.months()
        )
        .withColumn("latest_month", latest_month)
        .withColumn(
            "trailing_facts",
            when(has_full_year, F.sum("facts").over(series_window.rowsBetween(-11, 0))),
        )
        .withColumn("previous_trailing", lag("trailing_facts", 12).over(series_window))
        .filter("trailing_facts IS NOT NULL AND date_key <= latest_month")
        .selectExpr(
            "borough_name",
            "category",
            "date_key",
            "facts",
            "trailing_facts",
            "previous_trailing",
        )
        .withColumn(
            "relative_change", relative_change("trailing_facts", "previous_trailing")
        )
    )


@report
def weather_correlation(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the Pearson correlation of each crime rate and weather measure by borough; null if either is constant."""
    readings = explode_variants(
        {"measure": measure, "reading": col(measure)} for measure in MEASURES
    )
    both_vary = expr("min(rate) < max(rate) AND min(reading) < max(reading)")
    # The built-in corr would fail the job with a division by zero on a constant series.
    pearson = try_divide(
        covar_pop("rate", "reading"), stddev_pop("rate") * stddev_pop("reading")
    )
    return (
        unpivot_rates(warehouse.category_panel())
        .select("borough_name", "category", "rate", readings)
        .withColumn("rate", when(isnotnull("reading"), col("rate")))
        .groupBy("borough_name", "category", "measure")
        .agg(
            count("reading").alias("months"),
            when(both_vary, pearson).alias("correlation"),
        )
    )
