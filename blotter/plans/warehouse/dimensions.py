"""The five small dimensions: borough, geography, calendar, population and weather."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.functions.measures import total
from blotter.functions.months import parse_month
from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.places import find_population_conflicts
from blotter.operators.reshape import union_all
from blotter.operators.weather import find_weather_conflicts
from blotter.plans.warehouse.model import DerivedWarehouse, open_standalone_store
from blotter.plans.warehouse.tables import (
    DIM_BOROUGH,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_WEATHER,
    STREET_MONTHS,
    check_tables,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.store import Transaction

POPULATION_CONFLICTS = "population_conflicts"
WEATHER_CONFLICTS = "weather_conflicts"


def _count_street_rows_by_month(street: DataFrame) -> DataFrame:
    """Count street rows per raw month string, returning ``date_key`` and ``street_rows``."""
    counts = street.groupBy("month_text").agg(count("*").alias("street_rows"))
    return counts.select(parse_month("month_text").alias("date_key"), "street_rows")


def _build_calendar_table(calendar: Calendar, street_months: DataFrame) -> DataFrame:
    months = calendar.dimension(street_months.sparkSession)
    joined = months.join(street_months, "date_key", "left")
    return joined.groupBy(*months.columns).agg(
        total("street_rows").alias("street_rows")
    )


def write_calendar(
    transaction: Transaction,
    calendar: Calendar,
    new_street: DataFrame | None = None,
    afresh: bool = False,
) -> None:
    """Write the date dimension, adding any new street row counts to the stored ones (replacing them if ``afresh``).

    Counts are stored for all months, so the calendar can be extended without rereading the feeds.
    """
    if new_street is not None:
        existing_counts = [] if afresh else [transaction.read(STREET_MONTHS)]
        by_month = union_all(
            [*existing_counts, _count_street_rows_by_month(new_street)]
        ).groupBy("date_key")
        transaction.replace(
            STREET_MONTHS, by_month.agg(F.sum("street_rows").alias("street_rows"))
        )
    transaction.replace(
        DIM_DATE, _build_calendar_table(calendar, transaction.read(STREET_MONTHS))
    )


# Builders that derive each dimension and conflict report from the raw tables.
DIMENSION_TABLES: Mapping[str, Callable[[DerivedWarehouse], DataFrame]] = {
    DIM_BOROUGH: lambda source: source.boroughs,
    DIM_GEOGRAPHY: lambda source: source.geography,
    DIM_DATE: lambda source: _build_calendar_table(
        source.calendar, _count_street_rows_by_month(source.feeds.street())
    ),
    DIM_POPULATION: lambda source: source.population,
    POPULATION_CONFLICTS: lambda source: find_population_conflicts(
        source.population_figures
    ),
    DIM_WEATHER: lambda source: source.weather,
    WEATHER_CONFLICTS: lambda source: find_weather_conflicts(source.weather_readings),
}

# Tables that do not depend on the police feeds.
LOOKUP_TABLES = [name for name in DIMENSION_TABLES if name != DIM_DATE]


def write_dimension(
    transaction: Transaction, source: DerivedWarehouse, name: str
) -> DataFrame:
    """Write one of the ``DIMENSION_TABLES`` and return its stored rows."""
    return transaction.replace(name, DIMENSION_TABLES[name](source))


def _load(
    source: DerivedWarehouse,
    output_dir: str | None,
    name: str,
    *report_tables: str,
    **parent_tables: DataFrame
) -> DataFrame:
    """Write a dimension and its conflict reports, committing only if the dimension satisfies its constraints."""
    spark = source.feeds.spark
    with open_standalone_store(spark, output_dir).transaction() as transaction:
        writes = [
            partial(write_dimension, transaction, source, table)
            for table in (name, *report_tables)
        ]
        stored = run_concurrently(spark, writes)[0]
        check_tables({name: stored, **parent_tables}, [name])
    return stored


def dim_borough(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load the boroughs with their weather grids and the length of each name before truncation."""
    return _load(DerivedWarehouse(Feeds(spark, folder)), output_dir, DIM_BOROUGH)


def dim_geography(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load the mapping of census areas to boroughs. Areas whose name matches no borough are excluded."""
    source = DerivedWarehouse(Feeds(spark, folder))
    return _load(source, output_dir, DIM_GEOGRAPHY, dim_borough=source.boroughs)


def dim_date(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the date dimension with the season and raw street row count of each month."""
    return _load(
        DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of)),
        output_dir,
        DIM_DATE,
    )


def dim_population(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load yearly borough populations. Borough-years with conflicting values go to ``population_conflicts``."""
    source = DerivedWarehouse(Feeds(spark, folder))
    return _load(
        source,
        output_dir,
        DIM_POPULATION,
        POPULATION_CONFLICTS,
        dim_borough=source.boroughs,
    )


def dim_weather(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load monthly weather for the boroughs' grids. Conflicting readings go to ``weather_conflicts``."""
    source = DerivedWarehouse(Feeds(spark, folder), Calendar(start, as_of))
    return _load(
        source,
        output_dir,
        DIM_WEATHER,
        WEATHER_CONFLICTS,
        dim_date=source.calendar.dimension(spark),
    )
