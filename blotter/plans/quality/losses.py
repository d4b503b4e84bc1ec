"""Audits of which rows the load excludes, and why."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from blotter.functions.measures import total
from blotter.functions.months import year_of
from blotter.operators.calendar import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    Calendar,
    month_range,
)
from blotter.operators.facts import with_dimension_keys, with_population, with_weather
from blotter.operators.incidents import (
    case_files,
    is_identifiable,
    has_location,
    explode_incidents,
    get_deduplicated_reports,
)
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import (
    explode_variants,
    union_all,
    add_group_placeholders,
)
from blotter.plans.quality.fanout import count_rows_per_id
from blotter.plans.warehouse.model import DerivedWarehouse, Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES


def _left_join_dimensions(incidents: DataFrame, source: DerivedWarehouse) -> DataFrame:
    """Left join incidents to each dimension, keeping unmatched incidents."""
    keyed_incidents = with_dimension_keys(incidents, source.areas, source.calendar)
    return with_weather(
        with_population(keyed_incidents, source.population), source.weather
    )


def out_of_area_incidents(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return incidents excluded from the fact table because their area is unknown or maps to no known borough."""
    source = DerivedWarehouse(Feeds(spark, folder, forces))
    unmatched = join_lookup(
        explode_incidents(source.incidents), source.geography, "lsoa_code", "left_anti"
    )
    area_lookup = source.feeds.table("area_lookup").withColumn("is_listed", lit(True))
    return join_lookup(unmatched, area_lookup, "lsoa_code", "left").selectExpr(
        "source_id",
        "force_name",
        "crime_date",
        "lsoa_code",
        "area_name",
        "IF(is_listed, 'unknown_borough', 'unknown_code') AS reason",
    )


def out_of_calendar_incidents(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count, per force and month, the incidents excluded from facts and reports solely by the calendar range."""
    source = DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of))
    side = when(col("crime_date") < source.calendar.first, "before").otherwise("after")
    excluded = source.candidates_among(source.incidents).filter("NOT is_fact")
    return excluded.groupBy("force_name", "crime_date", side.alias("side")).agg(
        total("incidents").alias("incidents")
    )


def reconcile_counts(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count each force's input, output and dropped rows at every stage from raw feed to mart.

    Street rows pass through ``identified``, ``deduplicated``, ``located``, ``typed``, ``in_area``,
    ``in_calendar`` and ``in_mart`` in order. The ``outcomes`` stage deduplicates outcome rows to one per id.
    """
    feeds = Feeds(spark, folder, forces)
    source = DerivedWarehouse(feeds, Calendar(start, as_of))
    street = feeds.street()
    stage_filters = {
        "deduplicated": lit(True),
        "located": has_location(),
        "typed": isnotnull("crime_type"),
        "in_area": isnotnull("borough_id"),
        "in_calendar": col("is_fact"),
        "in_mart": expr("has_population AND has_weather"),
    }
    cumulative_filter, stage_counts = lit(True), []
    for stage, condition in stage_filters.items():
        cumulative_filter &= condition
        stage_counts.append(total("incidents", cumulative_filter).alias(stage))
    aggregations = [
        (
            street,
            [
                count("*").alias("street"),
                count_if(is_identifiable()).alias("identified"),
            ],
        ),
        (
            _left_join_dimensions(get_deduplicated_reports(case_files(street)), source),
            stage_counts,
        ),
        (
            feeds.outcomes(),
            [count("*").alias("outcome"), count_distinct("crime_id").alias("outcomes")],
        ),
    ]
    counts = union_all(
        df.groupBy("force_name").agg(*columns) for df, columns in aggregations
    )
    steps = [
        *pairwise(["street", "identified", *stage_filters]),
        ("outcome", "outcomes"),
    ]
    stages = explode_variants(
        {"stage": stage, "rows_in": col(previous), "rows_out": col(stage)}
        for previous, stage in steps
    )
    return (
        add_group_placeholders(
            counts, [{"force_name": force} for force in feeds.forces]
        )
        .select("force_name", stages)
        .groupBy("force_name", "stage")
        .agg(total("rows_in").alias("rows_in"), total("rows_out").alias("rows_out"))
        .withColumn("rows_lost", expr("rows_in - rows_out"))
    )


def foreign_key_audit(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find orphaned month, area, weather and population keys and outcome ids, and count the child rows of each."""
    source = DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of))
    is_orphan = {
        "crime_date": ~source.calendar.covers("crime_date"),
        "lsoa_code": isnull("borough_id"),
        "weather_id": expr("is_fact AND NOT has_weather"),
        "pop_id": expr("is_fact AND NOT has_population"),
    }
    orphan_keys = explode_variants(
        {"relation": column, "missing_key": when(condition, col(column).cast("string"))}
        for column, condition in is_orphan.items()
    )
    incident_keys = _left_join_dimensions(source.incidents, source).select(
        col("incidents").alias("child_rows"), orphan_keys
    )
    outcome_keys = (
        count_rows_per_id(source.feeds.rows())
        .filter("street_rows = 0")
        .selectExpr(
            "'outcome_crime_id' AS relation",
            "crime_id AS missing_key",
            "outcome_rows AS child_rows",
        )
    )
    return (
        union_all([incident_keys, outcome_keys])
        .filter("missing_key IS NOT NULL")
        .groupBy("relation", "missing_key")
        .agg(F.sum("child_rows").alias("child_rows"))
    )


@report
def panel_completeness(
    spark: SparkSession,
    warehouse: Warehouse,
    first_month: int = 201201,
    last_month: int = 201612,
) -> DataFrame:
    """Return the borough-months missing from the marts, and whether each lacks facts, population or weather."""
    counts = (
        warehouse.facts()
        .groupBy("borough_id", "crime_date")
        .agg(total("incidents").alias("fact_count"))
    )
    return (
        warehouse.boroughs.withColumn(
            "crime_date", explode(month_range(first_month, last_month))
        )
        .withColumn("year", year_of("crime_date"))
        .transform(with_population, warehouse.population)
        .transform(with_weather, warehouse.weather)
        .join(counts, ["borough_id", "crime_date"], "left")
        .fillna(0, "fact_count")
        .filter("fact_count = 0 OR NOT has_population OR NOT has_weather")
        .selectExpr(
            "borough_id",
            "crime_date AS date_key",
            "borough_name",
            "fact_count",
            "has_population",
            "has_weather",
        )
    )
