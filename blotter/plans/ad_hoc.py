"""Ad hoc Spark SQL queries on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.marts.dashboard import BOROUGH_MONTHS
from blotter.plans.marts.live_views import define_dashboard_views
from blotter.plans.warehouse.model import find_stored_warehouse
from blotter.sources.store import TableStore
from blotter.sources.views import publish_view


def register_store_views(store: TableStore) -> None:
    """Register session views for a store's tables, plus the warehouse timeline and dashboard exports if present."""
    tables = store.latest().tables
    if not tables:
        raise LookupError(f"Nothing is published in {store.folder}.")
    for name, files in tables.items():
        if files.schema:
            publish_view(f"`{name}`", store.scan(files))
    if warehouse := find_stored_warehouse(store):
        publish_view("incident_timeline", warehouse.itemised_timeline())
    if BOROUGH_MONTHS in tables:
        define_dashboard_views(store.spark, store.folder, database=None)


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run a Spark SQL query on the tables published in ``folder``, each exposed as a view of the same name."""
    register_store_views(TableStore(spark, folder))
    return spark.sql(statement)
