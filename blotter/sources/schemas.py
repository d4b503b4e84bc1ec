"""Declared schemas of the raw inputs. No job infers a schema from the data."""

import re
from collections.abc import Iterable

STREET, OUTCOME = "street", "outcome"
DEFAULT_FORCES = ("city", "metro")

# Source table for each weather measure.
WEATHER_TABLES = {
    "temp": "weather_temp",
    "rainfall": "weather_rain",
    "sun_hours": "weather_sun",
}

# The population sheet has a borough name column plus one column per year, so its schema grows every year.
POPULATION_SHEET = "borough_pop"
_YEAR_COLUMN = re.compile("pop_[0-9]{4}")
_DEFAULT_YEAR_COLUMNS = [f"pop_{year}" for year in range(2012, 2017)]

# Each force delivers one table per feed type, named <force>_street and <force>_outcome.
FEED_SCHEMAS = {
    STREET: (
        "crime_id string, crime_month string, lsoa_code string, crime_type string, "
        "last_outcome string, context_note string, delivered_on date"
    ),
    OUTCOME: "crime_id string, outcome_month string, outcome_type string, delivered_on date",
}

DIMENSION_SCHEMAS = {
    "area_lookup": "lsoa_code string, area_name string",
    "boroughs": "borough_id bigint, borough_name string, grid_id bigint",
    POPULATION_SHEET: "bor_name string",
    **dict.fromkeys(
        WEATHER_TABLES.values(), "period_text string, grid_id bigint, reading string"
    ),
}

_NAMED_SCHEMAS = {
    **DIMENSION_SCHEMAS,
    "borough_budget": "bor_name string, budget_year int, amount bigint",
    "label_rules": "label_kind string, label_text string, category string",
    "street_lines": "file_name string, line_no bigint, line_text string",
}


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def get_schema(table: str, source_columns: Iterable[str] = ()) -> str:
    """Return the declared schema of a raw table as a DDL string.

    The population schema includes every ``pop_YYYY`` column in ``source_columns``, defaulting to 2012 to 2016.
    """
    schema = _NAMED_SCHEMAS.get(table) or FEED_SCHEMAS.get(table.rpartition("_")[2])
    if schema is None:
        raise SchemaError(f"No schema is declared for a table named {table!r}.")
    if table == POPULATION_SHEET:
        year_columns = sorted(
            set(filter(_YEAR_COLUMN.fullmatch, map(str.lower, source_columns)))
        )
        schema += "".join(
            f", {column} int" for column in year_columns or _DEFAULT_YEAR_COLUMNS
        )
    return schema


def column_types(schema: str) -> dict[str, str]:
    """Parse a declared DDL schema into a mapping from column name to type."""
    return dict(field.split() for field in schema.split(","))


def feed_tables(forces: Iterable[str]) -> list[str]:
    """Return the street and outcome table names for the given forces."""
    return [f"{force}_{kind}" for force in forces for kind in FEED_SCHEMAS]


def warehouse_inputs(forces: Iterable[str] = DEFAULT_FORCES) -> list[str]:
    """Return the names of all raw tables needed to load a warehouse."""
    return [*feed_tables(forces), *DIMENSION_SCHEMAS]
