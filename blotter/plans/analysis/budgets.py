"""Cost efficiency of each borough's policing budget."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    rank,
    trim,
    try_divide,
    when,
)

from blotter.operators.facts import with_population
from blotter.operators.joins import join_lookup
from blotter.operators.marts import OUTCOME_COUNTS, outcome_totals
from blotter.operators.places import resolve_borough
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.session import run_concurrently
from blotter.sources.store import TableStore

BUDGET_EFFICIENCY = "budget_efficiency"
BUDGET_PROBLEMS = "budget_problems"


def validate_budgets(budgets_df: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    """Add ``borough_id`` to each budget row and record any validation failure in ``problem``."""
    is_usable = expr("coalesce(budget_year IS NOT NULL AND amount > 0, false)")
    amount = when(is_usable, col("amount"))
    borough_year_window = Window.partitionBy("borough_id", "budget_year")
    problem = (
        when(~is_usable, "unusable")
        .when(isnull("borough_id"), "unmatched")
        .when(
            F.min(amount).over(borough_year_window)
            != F.max(amount).over(borough_year_window),
            "conflicting",
        )
    )
    return resolve_borough(
        budgets_df, trim("bor_name"), boroughs_df, "left"
    ).withColumn("problem", problem)


def _compute_budget_efficiency(
    warehouse: Warehouse, validated_df: DataFrame
) -> DataFrame:
    budgets_df = validated_df.filter("problem IS NULL").selectExpr(
        "borough_id", "budget_year AS year", "amount AS budget"
    )
    counts_df = (
        warehouse.decided_facts()
        .groupBy("borough_id", "borough_name", "year")
        .agg(*outcome_totals())
    )
    successes = expr("warnings + penalties")
    year_rank = rank().over(
        Window.partitionBy("year").orderBy(desc("successes_per_million"))
    )
    return (
        join_lookup(
            with_population(counts_df, warehouse.population),
            budgets_df.distinct(),
            ["borough_id", "year"],
            "left",
        )
        .select(
            "borough_name",
            "year",
            *OUTCOME_COUNTS,
            "budget",
            try_divide("budget", "population").alias("budget_per_resident"),
            try_divide("budget", successes).alias("cost_per_success"),
            try_divide(successes * 1e6, "budget").alias("successes_per_million"),
        )
        .withColumn("year_rank", when(isnotnull("budget"), year_rank))
    )


@report
def budget_efficiency(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write each borough's yearly warnings and penalties relative to its budget, ranked by successes per million.

    A borough-year has a budget if all its usable rows in ``borough_budget`` have the same amount. Unusable,
    unmatched and conflicting rows are written to ``budget_problems``.
    """
    validated_df = validate_budgets(
        warehouse.feeds.table("borough_budget"), warehouse.boroughs
    )
    tables = {
        BUDGET_EFFICIENCY: _compute_budget_efficiency(warehouse, validated_df),
        BUDGET_PROBLEMS: validated_df.filter("problem IS NOT NULL"),
    }
    with TableStore(spark, output_dir).transaction() as transaction:
        return run_concurrently(
            spark, [partial(transaction.replace, *table) for table in tables.items()]
        )[0]
