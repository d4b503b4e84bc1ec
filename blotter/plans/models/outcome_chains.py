"""Final outcome probabilities from an absorbing Markov chain of successive case outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull

from blotter.functions.measures import total
from blotter.operators.categories import (
    NO_CONSEQUENCE,
    PENALTY,
    WARNING,
    categorise_labels,
)
from blotter.operators.outcomes import build_outcome_spells
from blotter.plans.models.convergence import NotConverged
from blotter.plans.warehouse.model import open_warehouse
from blotter.sources.scratch import passing_snapshots, snapshot

ABSORPTION_COLUMNS = {
    NO_CONSEQUENCE: "p_no_consequence",
    PENALTY: "p_penalty",
    WARNING: "p_warning",
}

# Each iteration doubles the number of steps, so this limit covers more transitions than any feed can contain.
MAX_DOUBLINGS = 64

# Iteration stops once the total unabsorbed probability is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-13


def compute_transition_probabilities(
    spells_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return the probability (``chance``) of each transition; a null ``next_outcome`` absorbs into ``category``."""
    transitions_df = (
        spells_df.groupBy("outcome", "next_outcome")
        .count()
        .withColumn("spells", F.sum("count").over(Window.partitionBy("outcome")))
        .selectExpr(
            "*",
            "count / spells AS chance",
            "'final_outcome' AS label_kind",
            "outcome AS label_key",
        )
    )
    return categorise_labels(transitions_df, rules_df).selectExpr(
        "outcome", "next_outcome", "spells", "chance", "category"
    )


def _square_transition_matrix(matrix_df: DataFrame) -> DataFrame:
    """Square the transition matrix with a self-join, carrying absorbed probability forward."""
    next_step_df = matrix_df.selectExpr(
        "outcome AS next_outcome", "struct(next_outcome, ending, chance) AS onward"
    )
    return (
        matrix_df.join(next_step_df, "next_outcome", "left")
        .groupBy(
            "outcome",
            "spells",
            "onward.next_outcome",
            coalesce("ending", "onward.ending").alias("ending"),
        )
        .agg(F.sum(expr("chance * coalesce(onward.chance, 1)")).alias("chance"))
    )


def compute_absorption_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Return each outcome's spell count and its absorption probability for each category.

    The matrix is squared until convergence, so long-lived cycles add only a few iterations.
    No subtraction is involved, so unreachable absorbing states keep a probability of exactly 0.
    """
    matrix_df = transitions_df.withColumn(
        "ending", expr("IF(next_outcome IS NULL, category, NULL)")
    )
    probability_exprs = [
        total("chance", col("ending") == category).alias(name)
        for category, name in ABSORPTION_COLUMNS.items()
    ]
    with passing_snapshots(transitions_df.sparkSession) as temp_snapshot:
        for _ in range(MAX_DOUBLINGS):
            matrix_df = temp_snapshot(matrix_df)
            if (
                matrix_df.agg(total("chance", isnull("ending"))).first()[0]
                <= _CONVERGENCE_TOLERANCE
            ):
                return snapshot(
                    matrix_df.groupBy("outcome", "spells").agg(*probability_exprs)
                )
            matrix_df = _square_transition_matrix(matrix_df)
    raise NotConverged(
        "Some outcomes lead only to one another, so their cases never end."
    )


def outcome_chain_endings(
    spark: SparkSession, folder: str, forces: Sequence[str] | None = None
) -> DataFrame:
    """Return each interim outcome's probability of ending in no consequence, a penalty or a warning."""
    warehouse = open_warehouse(spark, folder, forces)
    return compute_absorption_probabilities(
        compute_transition_probabilities(
            build_outcome_spells(warehouse.feeds.outcomes()), warehouse.rules
        )
    )
