"""Least-squares models of weather effects on crime. Both are solved in closed form with a few aggregations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when

from blotter.functions.measures import root_mean_square, total
from blotter.operators.categories import CRIME_CATEGORIES
from blotter.operators.forecast import (
    WEATHER_COEFFICIENT,
    build_backtest_cases,
    prediction_error,
)
from blotter.operators.marts import unpivot_rates
from blotter.operators.reshape import add_group_placeholders
from blotter.operators.weather import MEASURES
from blotter.plans.models.holdout import FIRST_TEST_MONTH
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report

# The weather measures are treated as collinear if the determinant of their correlation matrix is below this.
_MIN_INDEPENDENCE = 1e-12


def fit_coefficient(
    cases_df: DataFrame, first_test_month: int = FIRST_TEST_MONTH
) -> DataFrame:
    """Fit a least-squares coefficient per category on ``build_backtest_cases`` training rows and report test RMSE."""
    is_train = col("target_date") < first_test_month
    category_window = Window.partitionBy("category")
    predictor = when(is_train, expr("base_count * shift"))
    coefficient = try_divide(
        F.sum(predictor * expr("actual - base_count")).over(category_window),
        F.sum(predictor * predictor).over(category_window),
    )
    return (
        cases_df.withColumn("fitted", coefficient)
        .groupBy("category")
        .agg(
            count_if(is_train).alias("train_cases"),
            count_if(~is_train).alias("test_cases"),
            F.max("fitted").alias("coefficient"),
            root_mean_square(when(~is_train, prediction_error(col("fitted")))).alias(
                "test_rmse"
            ),
            root_mean_square(
                when(~is_train, prediction_error(WEATHER_COEFFICIENT))
            ).alias("preset_rmse"),
        )
    )


@report
def fit_forecast_coefficient(
    spark: SparkSession, warehouse: Warehouse, first_test_month: int = FIRST_TEST_MONTH
) -> DataFrame:
    """Fit the forecast's weather coefficient per category and compare it with the preset value on the test period."""
    return fit_coefficient(
        build_backtest_cases(warehouse.category_panel()), first_test_month
    )


def _comoment_name(left: str, right: str) -> str:
    return "_by_".join(sorted((left, right)))


def _determinant_sql(columns: Sequence[str]) -> str:
    """Build SQL for the determinant of the 3x3 co-moment matrix between the weather measures and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_comoment_name(row, column) for column in columns] for row in MEASURES
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def regress_rates(trend_df: DataFrame) -> DataFrame:
    """Regress each category's rate on the three weather measures by least squares, with borough fixed effects.

    Summing within-borough co-moments eliminates the per-borough intercepts, leaving three normal
    equations that are solved with Cramer's rule.
    """
    comoment_pairs = {
        _comoment_name(*pair): pair
        for pair in combinations_with_replacement((*MEASURES, "rate"), 2)
    }
    borough_comoments_df = (
        unpivot_rates(trend_df.dropna(subset=MEASURES))
        .groupBy("category", "borough_name")
        .agg(
            count("*").alias("observations"),
            *(
                expr(f"count(*) * covar_pop({left}, {right}) AS {name}")
                for name, (left, right) in comoment_pairs.items()
            ),
        )
    )
    diagonal_product_sql = " * ".join(
        _comoment_name(measure, measure) for measure in MEASURES
    )
    slope_cols = dict(zip(MEASURES, ("temp_slope", "rain_slope", "sun_slope")))
    slope_exprs = [
        f"{_determinant_sql(['rate' if column == measure else column for column in MEASURES])} / determinant AS {slope}"
        for measure, slope in slope_cols.items()
    ]
    explained_ss_sql = " + ".join(
        f"{slope} * {_comoment_name(measure, 'rate')}"
        for measure, slope in slope_cols.items()
    )
    return (
        add_group_placeholders(
            borough_comoments_df,
            [{"category": category} for category in CRIME_CATEGORIES],
        )
        .groupBy("category")
        .agg(
            total("observations").alias("observations"),
            *(F.sum(name).alias(name) for name in comoment_pairs),
        )
        .withColumn("determinant", expr(_determinant_sql(MEASURES)))
        .withColumn(
            "determinant",
            expr(
                f"IF(determinant > {_MIN_INDEPENDENCE} * {diagonal_product_sql}, determinant, NULL)"
            ),
        )
        .selectExpr("*", *slope_exprs)
        .withColumn(
            "rmse",
            expr(
                f"sqrt(try_divide(abs({_comoment_name('rate', 'rate')} - ({explained_ss_sql})), observations))"
            ),
        )
        .selectExpr("category", "observations", *slope_cols.values(), "rmse")
    )


@report
def weather_rate_regression(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate the marginal effect on each category's rate per degree, millimetre of rain and hour of sun.

    Each borough has its own intercept. Slopes are null where they are not identifiable from the data.
    """
    return regress_rates(warehouse.category_panel())
