"""Incident-level tables for drilling down into dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.months import season_of
from blotter.operators.categories import with_deciding_category
from blotter.operators.dictionaries import CRIME_TYPE
from blotter.operators.facts import with_population, with_weather
from blotter.operators.joins import join_lookup
from blotter.operators.weather import MEASURES
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.scratch import Materializer, passing_snapshots
from blotter.sources.store import TableStore


def build_detail_rows(warehouse: Warehouse, snapshot: Materializer) -> DataFrame:
    """Build one denormalized row per incident in the efficiency mart, with labels, categories, location and weather."""
    return (
        warehouse.labelled_facts(snapshot)
        .transform(with_population, warehouse.population)
        .transform(with_weather, warehouse.weather)
        .filter("has_population AND has_weather")
        .transform(with_deciding_category)
        .withColumn("season", season_of("crime_date"))
        .selectExpr(
            "crime_id",
            "source_id",
            "crime_date",
            "season",
            "lsoa_code",
            "borough_name",
            "population",
            "crime_type",
            "category AS crime_category",
            "first_outcome",
            "final_outcome",
            "deciding_category",
            *MEASURES,
        )
    )


@report
def incident_detail(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per incident in the efficiency mart, for dashboard drill-down."""
    with passing_snapshots(spark) as snapshot:
        return TableStore(spark, output_dir).publish(
            "incident_detail", build_detail_rows(warehouse, snapshot)
        )


@report
def incident_group_totals(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Write every fact with its borough-month total and its category and area totals within that borough-month.

    A window over the facts would cause skew by sending a large borough-month to a single task. Instead, the facts
    are pre-aggregated by area, month and category, the windows run over those counts, and the result is joined back.
    """
    group_keys = ["borough_id", "crime_date", "lsoa_code", "category"]
    month_keys = group_keys[:2]
    partition_keys = {
        "month_total": month_keys,
        "category_total": [*month_keys, "category"],
        "area_total": [*month_keys, "lsoa_code"],
    }
    totals = {
        name: F.sum("count").over(Window.partitionBy(*keys))
        for name, keys in partition_keys.items()
    }
    with passing_snapshots(spark) as snapshot:
        facts = snapshot(
            warehouse.facts([CRIME_TYPE], itemised=True).select(
                "source_id", *group_keys
            )
        )
        group_totals = snapshot(
            facts.groupBy(*group_keys).count().withColumns(totals).drop("count")
        )
        rows = join_lookup(facts, group_totals, group_keys).selectExpr(
            "source_id",
            *group_keys,
            *totals,
            "category_total / month_total AS category_share",
        )
        return TableStore(spark, output_dir).publish("incident_group_totals", rows)
