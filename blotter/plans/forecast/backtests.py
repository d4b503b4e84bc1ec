"""Forecast evaluation: single-month backtests, rolling backtests and coefficient sweeps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence

from blotter.functions.measures import root_mean_square
from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.facts import filter_by_months
from blotter.operators.forecast import (
    BASE_MONTH,
    DASHBOARD_WEIGHTS,
    TARGET_MONTH,
    WEATHER_COEFFICIENT,
    backtest,
    build_backtest_cases,
    prediction_error,
    predicted_count,
    summarize_backtest_errors,
    with_forecast,
)
from blotter.plans.forecast.next_month import get_month_pairs
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report


@report
def category_matrix(
    spark: SparkSession,
    warehouse: Warehouse,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
) -> DataFrame:
    """Pivot each borough's actual fact counts by category for the base and target months; empty cells are null."""
    return (
        filter_by_months(warehouse.categorised_facts(), base_month, target_month)
        .groupBy("borough_name", "crime_date")
        .pivot("category", list(CATEGORY_COLUMNS))
        .agg(F.sum("incidents"))
        .withColumnsRenamed(CATEGORY_COLUMNS)
    )


@report
def forecast_backtest(
    spark: SparkSession,
    warehouse: Warehouse,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
    weights: Mapping[str, float] = DASHBOARD_WEIGHTS,
) -> DataFrame:
    """Compare the forecast with actuals, returning the percentage error per category and inaccuracy per borough.

    ``inaccuracy`` weights the categories by ``weights``; ``inaccuracy_equal`` weights them equally.
    """
    return backtest(
        with_forecast(
            get_month_pairs(warehouse, base_month, target_month), coefficient
        ),
        weights,
    )


@report
def forecast_inaccuracy(
    spark: SparkSession,
    warehouse: Warehouse,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Return the mean percentage error across boroughs; negative values indicate under-forecasting."""
    return summarize_backtest_errors(
        forecast_backtest(spark, warehouse, base_month, target_month, coefficient)
    )


@report
def rolling_backtest(
    spark: SparkSession, warehouse: Warehouse, coefficient: float = WEATHER_COEFFICIENT
) -> DataFrame:
    """Backtest the forecast on every pair of consecutive months against a naive no-change baseline."""
    return (
        build_backtest_cases(warehouse.category_panel())
        .groupBy("target_date", "category")
        .agg(
            count("*").alias("cases"),
            F.sum(predicted_count(coefficient)).alias("forecast_total"),
            F.sum("actual").alias("actual_total"),
            avg(F.abs(prediction_error(coefficient))).alias("mean_abs_error"),
            avg(expr("abs(base_count - actual)")).alias("naive_abs_error"),
        )
    )


@report
def coefficient_sweep(
    spark: SparkSession,
    warehouse: Warehouse,
    last_step: int = 30,
    steps_per_unit: int = 20,
) -> DataFrame:
    """Backtest the coefficients ``step / steps_per_unit`` for steps 0 through ``last_step`` over the full history."""
    return (
        build_backtest_cases(warehouse.category_panel())
        .withColumn("step_no", explode(sequence(lit(0), lit(last_step))))
        .withColumn("coefficient", col("step_no") / steps_per_unit)
        .withColumn("error", prediction_error(col("coefficient")))
        .groupBy("category", "step_no", "coefficient")
        .agg(
            count("*").alias("cases"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mean_abs_error"),
            root_mean_square("error").alias("rmse"),
        )
    )
