"""Decompose an unbalanced panel into borough, yearly trend and seasonal factors."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions.measures import total
from blotter.operators.marts import BOROUGH_MONTH, MART_KEY
from blotter.plans.models.convergence import NotConverged
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.scratch import passing_snapshots, snapshot

log = logging.getLogger(__name__)

# The fit has converged when every fitted marginal total is within this relative tolerance of the observed total.
MARGIN_TOLERANCE = 1e-9
MAX_SCALING_PASSES = 100

# Minimal regularisation to resolve factors that gaps in the panel leave unidentifiable.
_RIDGE = 1e-13


def _fit_poisson(panel_df: DataFrame) -> DataFrame:
    """Add ``fitted`` counts from a Poisson regression on borough, year and month, with population as exposure."""
    level_cols, index_cols = (
        [f"{margin}_{suffix}" for margin in MART_KEY] for suffix in ("level", "number")
    )
    # A label of 1 weighted by `facts` gives the same solution, with an initialisation robust to very large counts.
    train_df = panel_df.selectExpr(
        "*",
        "1 AS label",
        "ln(population / facts) AS offset",
        *(
            f"concat('{margin} ', {margin}) AS {level_col}"
            for margin, level_col in zip(MART_KEY, level_cols)
        ),
    )
    indexer = StringIndexer(inputCols=level_cols, outputCols=index_cols).fit(train_df)
    non_constant_cols = [
        column
        for column, labels in zip(index_cols, indexer.labelsArray)
        if len(labels) > 1
    ]
    if not non_constant_cols:
        return panel_df.withColumn("fitted", col("facts").cast("double"))
    encoder = OneHotEncoder(
        inputCols=non_constant_cols,
        outputCols=[f"{column}_flags" for column in non_constant_cols],
    )
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="facts", offsetCol="offset", regParam=_RIDGE
    )
    indexed_df = indexer.transform(train_df)
    model = Pipeline(stages=[encoder, assembler, regression]).fit(indexed_df)
    return model.transform(indexed_df).selectExpr(
        *panel_df.columns, "prediction * facts AS fitted"
    )


def _scale_to_margins(fitted_df: DataFrame) -> DataFrame:
    """Run one pass of iterative proportional fitting, keeping ``fitted`` a product of the three factors."""
    for margin in MART_KEY:
        margin_window = Window.partitionBy(margin)
        fitted_df = fitted_df.withColumn(
            "fitted",
            col("fitted")
            * F.sum("facts").over(margin_window)
            / F.sum("fitted").over(margin_window),
        )
    return fitted_df


def _max_margin_error(fitted_df: DataFrame) -> float:
    margin_groups = fitted_df.groupingSets([[margin] for margin in MART_KEY], *MART_KEY)
    errors_df = margin_groups.agg(
        F.abs(F.sum("fitted") / F.sum("facts") - 1).alias("gap")
    )
    return errors_df.agg(F.max("gap")).first()[0] or 0.0


def fit_factors(panel_df: DataFrame) -> tuple[DataFrame, float]:
    """Add ``fitted`` counts, modelled as population multiplied by borough, year and month factors.

    The factors match fitted to observed marginal totals; the maximum remaining relative error is also
    returned. Regression converges in a few iterations even where proportional fitting would need
    hundreds, so the latter only corrects rounding error. ``panel_df`` should be materialised.
    """
    with passing_snapshots(panel_df.sparkSession) as temp_snapshot:
        fitted_df = _fit_poisson(panel_df)
        for _ in range(MAX_SCALING_PASSES + 1):
            fitted_df = temp_snapshot(fitted_df)
            max_error = _max_margin_error(fitted_df)
            if max_error <= MARGIN_TOLERANCE:
                return snapshot(fitted_df), max_error
            fitted_df = _scale_to_margins(fitted_df)
    raise NotConverged(
        f"The seasonal fit did not converge: a margin is off by {max_error:g}."
    )


@report
def seasonal_factor_fit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare each borough-month's incident count with the expected count for its borough, year and season.

    Logs successful convergence and raises ``NotConverged`` otherwise.
    """
    counts_df = (
        warehouse.facts().groupBy(*BOROUGH_MONTH).agg(total("incidents").alias("facts"))
    )
    fitted_df, max_error = fit_factors(
        snapshot(
            warehouse.panel(counts_df).selectExpr(*MART_KEY, "facts", "population")
        )
    )
    log.info("The seasonal fit converged: no margin is off by more than %g", max_error)
    return fitted_df.selectExpr(
        *MART_KEY, "facts", "fitted", "facts / fitted AS excess_ratio"
    )
