"""Build the borough, geography and population dimensions from sheets that reference boroughs by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    expr,
    isnull,
    length,
    replace,
    substring,
    trim,
    when,
)

from blotter.functions.keys import composite_key
from blotter.functions.text import normalise_text, trimmed_length
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import to_long

BOROUGH_NAME_WIDTH = 22

# An area name is its borough name followed by a suffix of this length, such as " 001A".
AREA_SUFFIX_LENGTH = 5

_YEAR_COLUMN_PREFIX = "pop_"


def build_borough_dimension(boroughs: DataFrame) -> DataFrame:
    """Return each borough with its name truncated to the warehouse column width, and the length of the full name."""
    return boroughs.select(
        "borough_id",
        substring("borough_name", 1, BOROUGH_NAME_WIDTH).alias("borough_name"),
        "grid_id",
        trimmed_length("borough_name").alias("name_length"),
    )


def build_borough_name_lookup(boroughs: DataFrame) -> DataFrame:
    """Map each normalised name to its ``borough_id``, using the lowest id if several boroughs share a name."""
    return boroughs.groupBy(normalise_text("borough_name").alias("name_key")).agg(
        F.min("borough_id").alias("borough_id")
    )


def resolve_borough(
    df: DataFrame, name: Column, boroughs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``borough_id`` by looking up the normalised name. An inner join drops rows with an unknown name."""
    keyed_rows = df.withColumn("name_key", normalise_text(name))
    return join_lookup(
        keyed_rows, build_borough_name_lookup(boroughs), "name_key", how
    ).drop("name_key")


def build_geography_dimension(area_lookup: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Map each census area to its borough by removing the suffix from the area name."""
    suffix = substring("area_name", -AREA_SUFFIX_LENGTH, AREA_SUFFIX_LENGTH)
    valid_areas = area_lookup.filter(length("area_name") > AREA_SUFFIX_LENGTH)
    return resolve_borough(valid_areas, replace("area_name", suffix), boroughs).select(
        "lsoa_code", "borough_id"
    )


def diff_areas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the areas added, moved or removed between two geography versions, with their old and new borough ids."""
    joined = old.withColumnRenamed("borough_id", "old_borough_id").join(
        new, "lsoa_code", "full"
    )
    change = (
        when(isnull("old_borough_id"), "area_added")
        .when(isnull("borough_id"), "area_removed")
        .when(expr("borough_id != old_borough_id"), "area_moved")
    )
    return joined.select(
        change.alias("change"), "lsoa_code", "old_borough_id", "borough_id"
    ).dropna(subset="change")


def diff_boroughs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the boroughs added, removed, renamed or assigned to another weather grid, with their old and new grid ids."""
    before = old.toDF(*(f"old_{column}" for column in old.columns))
    joined = before.join(new, expr("old_borough_id = borough_id"), "full")
    same_name = "borough_name <=> old_borough_name AND name_length <=> old_name_length"
    conditions = {
        "borough_added": "old_borough_id IS NULL",
        "borough_removed": "borough_id IS NULL",
        "borough_renamed": f"borough_id = old_borough_id AND NOT ({same_name})",
        "grid_changed": "grid_id != old_grid_id",
    }
    change = explode(
        array_compact(
            array(
                *(when(expr(condition), name) for name, condition in conditions.items())
            )
        )
    )
    return joined.select(
        change.alias("change"), "old_borough_id", "borough_id", "old_grid_id", "grid_id"
    )


def population_figures(sheet: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Unpivot the ``pop_<year>`` columns and return the ``lowest`` and ``highest`` positive value per borough-year."""
    year_by_column = {
        column: column.removeprefix(_YEAR_COLUMN_PREFIX)
        for column in sheet.columns
        if column.startswith(_YEAR_COLUMN_PREFIX)
    }
    resolved = resolve_borough(sheet, trim("bor_name"), boroughs)
    return (
        to_long(resolved, ["borough_id"], year_by_column, "year", "population")
        .filter("population > 0")
        .groupBy(expr("CAST(year AS int) AS year"), "borough_id")
        .agg(F.min("population").alias("lowest"), F.max("population").alias("highest"))
    )


def build_population_dimension(figures: DataFrame) -> DataFrame:
    """Return one population row per borough and year, excluding those with conflicting figures."""
    return (
        figures.filter("lowest = highest")
        .withColumn("pop_id", composite_key("year", "borough_id"))
        .selectExpr("pop_id", "year", "borough_id", "lowest AS population")
    )


def find_population_conflicts(figures: DataFrame) -> DataFrame:
    """Return the borough-years excluded from the population dimension because their figures conflict."""
    return figures.filter("lowest != highest")
