"""Predict the probability that an incident ends in a penalty, using features known when it is reported.

The model is an interpretable table: a penalty rate per crime type, plus odds multipliers for
borough and calendar month. Estimates from small samples are shrunk towards no effect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    tanh,
    try_divide,
)

from blotter.functions.months import month_of
from blotter.functions.text import normalise_text
from blotter.operators.categories import PENALTY
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import create_literal_df, explode_variants, union_all
from blotter.plans.models.holdout import FIRST_TEST_MONTH
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.scratch import passing_snapshots, snapshot
from blotter.sources.store import TableStore

PENALTY_MODEL = "penalty_model"

_ODDS_FACTORS = ("borough_name", "month")

# The prior on each factor's log odds has a standard deviation of 0.2.
_PRIOR_PRECISION = 1 / 0.2**2

_OVERALL = "overall"


def _estimate_type_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Return the overall penalty rate and its prior weight, in cases, for smoothing per-type rates.

    The weight is the ratio of within-type to between-type variance (Buhlmann credibility).
    """
    type_counts_df = counts_df.groupBy("type_key").agg(
        F.sum("cases").alias("cases"), F.sum("penalties").alias("penalties")
    )
    overall_rate, mean_square = type_counts_df.selectExpr(
        "sum(penalties) / sum(cases)", "sum(penalties / cases * penalties) / sum(cases)"
    ).first()
    if overall_rate is None:
        return 0.5, 1.0
    return overall_rate, max(overall_rate - mean_square, 0.0) / max(
        mean_square - overall_rate**2, 1e-12
    )


def _fit_odds_factors(counts_df: DataFrame) -> DataFrame:
    """Estimate borough and month odds multipliers relative to the ``type_share`` baseline.

    Effects are shrunk using two-fold cross-validation on even and odd years, so that noise
    and duplicate cases are not mistaken for a real effect.
    """
    factor_levels = explode_variants(
        {"factor": factor, "level": col(factor)} for factor in _ODDS_FACTORS
    )
    fold_stats_df = (
        counts_df.select("*", factor_levels)
        .withColumn("half", expr("IF(year % 2 = 0, 'even', 'odd')"))
        .groupBy("factor", "level")
        .pivot("half", ["even", "odd"])
        .agg(
            F.sum(expr("penalties - cases * type_share")).alias("surplus"),
            F.sum(expr("cases * type_share * (1 - type_share)")).alias("evidence"),
        )
        .fillna(0.0)
    )

    def estimate_effect(*folds: str) -> Column:
        residual, information = (
            sum(col(f"{fold}_{name}") for fold in folds)
            for name in ("surplus", "evidence")
        )
        return residual / (information + _PRIOR_PRECISION)

    fold_effects = [(estimate_effect("even"), "odd"), (estimate_effect("odd"), "even")]
    observed_gain = F.sum(
        sum(effect * col(f"{holdout}_surplus") for effect, holdout in fold_effects)
    )
    expected_gain = F.sum(
        sum(effect**2 * col(f"{holdout}_evidence") for effect, holdout in fold_effects)
    )
    factor_window = Window.partitionBy("factor")
    shrinkage_factor = least(
        greatest(
            try_divide(
                observed_gain.over(factor_window), expected_gain.over(factor_window)
            ),
            lit(0.0),
        ),
        lit(1.0),
    )
    # The effect is a single Newton step in log odds; tanh damps extreme values to prevent overshooting.
    return fold_stats_df.select(
        "factor",
        "level",
        exp(2 * tanh(shrinkage_factor * estimate_effect("even", "odd") / 2)).alias(
            "value"
        ),
    )


def train_penalty_model(cases_df: DataFrame) -> DataFrame:
    """Train on decided cases and return the model as rows of ``factor``, ``level`` and ``value``.

    Cases are aggregated to counts per type, borough, year and month before fitting.
    """
    counts_df = cases_df.groupBy("type_key", "year", *_ODDS_FACTORS).agg(
        count("*").alias("cases"), count_if("penalised").alias("penalties")
    )
    counts_df = snapshot(counts_df)
    overall_rate, prior_weight = _estimate_type_prior(counts_df)
    type_window = Window.partitionBy("type_key")
    smoothed_rate = (
        F.sum("penalties").over(type_window) + prior_weight * overall_rate
    ) / (F.sum("cases").over(type_window) + prior_weight)
    counts_df = counts_df.withColumn("type_share", smoothed_rate)
    type_rates_df = counts_df.selectExpr(
        "'type_key' AS factor", "type_key AS level", "type_share AS value"
    ).distinct()
    overall_rate_df = create_literal_df(
        cases_df.sparkSession, [{"factor": _OVERALL, "value": overall_rate}]
    )
    return union_all([type_rates_df, _fit_odds_factors(counts_df), overall_rate_df])


def score_penalties(cases_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add each case's penalty ``probability``. Unseen types use the overall rate; unseen boroughs have no effect."""

    def join_factor_value(df: DataFrame, factor: str) -> DataFrame:
        lookup_df = model_df.filter(col("factor") == factor).selectExpr(
            f"level AS {factor}", "value"
        )
        return join_lookup(df.drop("value"), lookup_df, factor, "left")

    overall_rate = model_df.filter(col("factor") == _OVERALL).first().value
    scored_df = join_factor_value(cases_df, "type_key").withColumn(
        "probability", coalesce("value", lit(overall_rate))
    )
    adjusted_probability = expr(
        "coalesce(probability * value / (1 - probability + probability * value), probability)"
    )
    for factor in _ODDS_FACTORS:
        scored_df = join_factor_value(scored_df, factor).withColumn(
            "probability", adjusted_probability
        )
    return scored_df.drop("value")


@report
def penalty_propensity(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    first_test_month: int = FIRST_TEST_MONTH,
) -> DataFrame:
    """Train on cases before ``first_test_month``, score the remaining cases, and write the model and scores."""
    is_train = col("crime_date") < first_test_month
    with TableStore(spark, output_dir).transaction() as transaction, passing_snapshots(
        spark
    ) as temp_snapshot:
        cases_df = temp_snapshot(
            warehouse.decided_facts()
            .filter("source_id IS NOT NULL")
            .withColumns(
                {
                    "type_key": normalise_text("crime_type"),
                    "penalised": col("deciding_category") == PENALTY,
                }
            )
            .withColumn("month", month_of("crime_date").cast("string"))
            .selectExpr(
                "source_id",
                "crime_date",
                "year",
                "type_key",
                *_ODDS_FACTORS,
                "penalised",
            )
        )
        model_df = transaction.replace(
            PENALTY_MODEL, train_penalty_model(cases_df.filter(is_train))
        )
        scored_df = score_penalties(cases_df.filter(~is_train), model_df)
        output_cols = (
            "source_id",
            "crime_date",
            "borough_name",
            "penalised",
            "probability",
        )
        return transaction.replace(
            "penalty_propensity", scored_df.selectExpr(*output_cols)
        )
