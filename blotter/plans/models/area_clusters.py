"""K-means clustering of census areas by crime category distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, lit

from blotter.functions.measures import total
from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.marts import category_totals
from blotter.plans.models.convergence import NotConverged
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.session import run_concurrently
from blotter.sources.scratch import snapshot

SHARE_COLUMNS = tuple(f"{column}_share" for column in CATEGORY_COLUMNS.values())

# k-means only finds a local optimum, so run it with several seeds and keep the best model.
_SEEDS = (1, 2, 3)

# Runs that reach this iteration limit are treated as unconverged and discarded.
MAX_PASSES = 300


def cluster_areas(areas_df: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a zero-based ``cluster_id`` based on the four category shares. ``areas_df`` is scanned several times.

    Share vectors are deduplicated and weighted by their area count. If there are at most
    ``clusters`` distinct vectors, each gets its own cluster.
    """
    shares = array(*SHARE_COLUMNS)
    distinct_shares_df = snapshot(
        areas_df.groupBy(shares.alias("mix")).count().sortWithinPartitions("mix")
    )
    sample_shares = sorted(row.mix for row in distinct_shares_df.take(clusters + 1))
    if len(sample_shares) <= clusters:
        return areas_df.withColumn(
            "cluster_id",
            array_position(
                lit(sample_shares).cast("array<array<double>>"), shares
            ).cast("int")
            - 1,
        )
    features_df = distinct_shares_df.withColumn("features", array_to_vector("mix"))
    estimators = [
        KMeans(
            k=clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster_id",
            initMode="random",
            tol=1e-12,
            maxIter=MAX_PASSES,
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        areas_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    converged_models = [model for model in models if model.summary.numIter < MAX_PASSES]
    if not converged_models:
        raise NotConverged(f"The clusters were still moving after {MAX_PASSES} passes.")
    best_model = min(
        converged_models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(
        areas_df.withColumn("features", array_to_vector(shares))
    ).drop("features")


@report
def area_crime_clusters(
    spark: SparkSession, warehouse: Warehouse, clusters: int = 4
) -> DataFrame:
    """Cluster census areas by their four crime category shares so that similar areas can be compared."""
    facts_by_area = warehouse.categorised_facts().groupBy("lsoa_code")
    share_exprs = [
        f"{count_col} / facts AS {share_col}"
        for count_col, share_col in zip(CATEGORY_COLUMNS.values(), SHARE_COLUMNS)
    ]
    areas_df = facts_by_area.agg(
        total("incidents").alias("facts"), *category_totals()
    ).selectExpr("lsoa_code", "facts", *share_exprs)
    return cluster_areas(snapshot(areas_df), clusters)
