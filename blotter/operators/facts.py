"""Fact rows: incidents that have a crime type and fall within the known geography and calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from blotter.functions.keys import composite_key
from blotter.functions.months import year_of
from blotter.operators.calendar import Calendar
from blotter.operators.joins import join_lookup
from blotter.operators.weather import MEASURES

FACT_COLUMNS = (
    "crime_id",
    "source_id",
    "crime_date",
    "lsoa_code",
    "borough_id",
    "weather_id",
    "pop_id",
)


def with_borough(rows: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Add ``borough_name`` and ``grid_id`` by joining on ``borough_id``."""
    return join_lookup(rows, boroughs.drop("name_length"), "borough_id")


def is_fact_candidate() -> Column:
    """Check whether an incident with dimension keys qualifies as a fact, ignoring the calendar range."""
    return expr(
        "crime_type IS NOT NULL AND borough_id IS NOT NULL AND crime_date IS NOT NULL"
    )


def with_dimension_keys(
    incidents: DataFrame, areas: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add each incident's borough, ``year``, weather and population keys, and an ``is_fact`` flag.

    ``areas`` is the geography enriched by ``with_borough``. The weather and population keys are computed rather
    than looked up, so they are populated even when the dimensions have no matching row.
    """
    year = year_of("crime_date")
    return join_lookup(incidents, areas, "lsoa_code", "left").withColumns(
        {
            "year": year,
            "weather_id": composite_key("crime_date", "grid_id"),
            "pop_id": composite_key(year, "borough_id"),
            "is_fact": is_fact_candidate() & calendar.covers("crime_date"),
        }
    )


def select_facts(
    incidents: DataFrame, areas: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the incidents that qualify as facts, with their dimension keys."""
    return (
        with_dimension_keys(incidents, areas, calendar)
        .filter("is_fact")
        .drop("is_fact")
    )


def filter_by_months(rows: DataFrame, *months: int) -> DataFrame:
    """Filter facts or counts to the given month keys. Partition pruning applies when reading stored facts."""
    return rows.filter(col("crime_date").isin(*months))


def with_population(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Left join ``population`` on ``borough_id`` and ``year``, and add a ``has_population`` flag."""
    joined = join_lookup(
        rows, population.drop("pop_id"), ["borough_id", "year"], "left"
    )
    return joined.withColumn("has_population", isnotnull("population"))


def with_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join weather on ``grid_id`` and ``crime_date``. ``has_weather`` flags matches, even with null measures."""
    weather_lookup = weather.selectExpr(
        "grid_id", "date_key AS crime_date", "true AS has_weather", *MEASURES
    )
    joined = join_lookup(rows, weather_lookup, ["grid_id", "crime_date"], "left")
    return joined.withColumn("has_weather", isnotnull("has_weather"))
