"""Immutable forecasts generated from a weather outlook and scored after their target month ends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, lit

from blotter.functions.measures import relative_change
from blotter.functions.months import last_day_of, next_month
from blotter.operators.categories import CRIME_CATEGORIES, with_categories
from blotter.operators.dictionaries import CRIME_TYPE
from blotter.operators.forecast import (
    WEATHER_COEFFICIENT,
    predicted_count,
    compute_outlook_shifts,
)
from blotter.operators.joins import join_lookup
from blotter.operators.versions import build_incident_states, is_known_on
from blotter.operators.weather import compute_weather_normals
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.schemas import STREET
from blotter.sources.store import TableStore

ISSUED_FORECASTS = "issued_forecasts"

_KEY = ["borough_id", "target_date", "category"]


def _with_counts(df: DataFrame, facts_df: DataFrame, count_col: str) -> DataFrame:
    return df.join(
        facts_df.groupBy(*_KEY).agg(F.sum("incidents").alias(count_col)), _KEY, "left"
    ).fillna(0, count_col)


def _get_base_facts(warehouse: Warehouse) -> DataFrame:
    """Return each month's facts as of the end of the following month, which is their ``target_date``."""
    states_df = build_incident_states(
        warehouse.delivered_rows([STREET]), warehouse.feeds.forces
    )
    facts_df = warehouse.facts_among(states_df).withColumn(
        "target_date", next_month("crime_date")
    )
    return with_categories(
        facts_df.filter(is_known_on(last_day_of("target_date"))),
        warehouse.rules,
        [CRIME_TYPE],
    )


@report
def score_forecasts(
    spark: SparkSession, warehouse: Warehouse, forecasts_dir: str
) -> DataFrame:
    """Score the forecasts stored in ``forecasts_dir`` against the current fact counts.

    ``error`` is a percentage of the ``actual`` count, and is null when that count is 0.
    """
    facts_df = warehouse.categorised_facts().withColumnRenamed(
        "crime_date", "target_date"
    )
    scored_df = _with_counts(
        TableStore(spark, forecasts_dir).read(ISSUED_FORECASTS).drop("coefficient"),
        facts_df,
        "actual",
    )
    return scored_df.withColumn("error", 100 * relative_change("forecast", "actual"))


@report
def issue_monthly_forecasts(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    target_months: Sequence[int] | None = None,
    outlook: str | DataFrame | None = None,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Generate and store forecasts for ``target_months`` (default: the full calendar), then score all stored forecasts.

    A forecast scales the previous month's count by the shift from that month's weather to the ``outlook``. The outlook
    is a DataFrame or Parquet path with ``grid_id``, ``date_key``, ``temp``, ``rainfall`` and ``sun_hours``, and
    defaults to the target month's mean in prior years. To avoid data leakage, the target month's incidents and observed
    weather are not used, nor are reports delivered after it. Each borough-month is forecast once, as soon as its shift
    is available, and is never updated by later runs.
    """
    months = (
        warehouse.calendar.months()
        if target_months is None
        else lit(sorted(set(target_months)))
    )
    if outlook is None:
        outlook = compute_weather_normals(warehouse.weather, months)
    elif isinstance(outlook, str):
        outlook = spark.read.parquet(outlook)
    shifts_df = compute_outlook_shifts(warehouse.weather, outlook).filter(
        array_contains(months, col("target_date"))
    )
    targets_df = join_lookup(shifts_df, warehouse.boroughs, "grid_id")
    targets_df = targets_df.withColumn("category", explode(lit(list(CRIME_CATEGORIES))))
    forecasts_df = _with_counts(
        targets_df, _get_base_facts(warehouse), "base_count"
    ).select(
        *_KEY,
        "base_count",
        "shift",
        predicted_count(coefficient).alias("forecast"),
        lit(float(coefficient)).alias("coefficient"),
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        if ISSUED_FORECASTS in transaction:
            existing_df = transaction.read(ISSUED_FORECASTS)
            forecasts_df = existing_df.unionByName(
                forecasts_df.join(existing_df, _KEY, "left_anti")
            )
        transaction.replace(ISSUED_FORECASTS, forecasts_df.hint("rebalance"))
    return score_forecasts(spark, warehouse, store.folder)
