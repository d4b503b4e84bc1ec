"""Borough-month marts for police efficiency and for crime rates with weather."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.marts import (
    build_efficiency_mart,
    unpivot_trend_mart,
    build_trend_mart,
)
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.session import run_concurrently
from blotter.sources.store import TableStore
from blotter.sources.views import publish_view

POLICE_EFFICIENCY = "police_efficiency"
WEATHER_TREND = "weather_trend"


def _publish_mart(
    warehouse: Warehouse, table_name: str, mart_df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write a mart and record completeness metrics, expecting one row per borough and month in its date range."""
    spark = mart_df.sparkSession
    with TableStore(spark, output_dir).transaction() as transaction:
        stored_df, borough_count = run_concurrently(
            spark,
            [
                lambda: transaction.replace(table_name, mart_df),
                warehouse.boroughs.count,
            ],
        )
        month_span_sql = (
            "coalesce(max(year * 12 + month) - min(year * 12 + month) + 1, 0)"
        )
        row_count, month_count = stored_df.selectExpr(
            "count(*)", month_span_sql
        ).first()
        transaction.note(
            table_name,
            rows=row_count,
            boroughs=borough_count,
            months=month_count,
            missing_rows=borough_count * month_count - row_count,
        )
    return stored_df


@report
def police_efficiency(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write the main dashboard table: warning ratio, penalty ratio, crime rate and weather per borough and month.

    Incidents are classified by their first outcome, falling back to the final one if the first had no consequence.
    Incidents without an outcome are included in the denominators.
    """
    return _publish_mart(
        warehouse,
        POLICE_EFFICIENCY,
        build_efficiency_mart(warehouse.outcome_panel()),
        output_dir,
    )


@report
def weather_trend(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write the trend mart: crime category rates per 1,000 residents and weather, by borough and month."""
    return _publish_mart(
        warehouse,
        WEATHER_TREND,
        build_trend_mart(warehouse.category_panel()),
        output_dir,
    )


def register_trend_view(trend_df: DataFrame) -> DataFrame:
    """Publish the view ``weather_trend_long`` over a stored trend mart."""
    return publish_view("weather_trend_long", unpivot_trend_mart(trend_df))


@report
def weather_trend_long(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write the trend mart and publish a view unpivoted by category for dashboards to aggregate."""
    return register_trend_view(weather_trend(spark, warehouse, output_dir))
