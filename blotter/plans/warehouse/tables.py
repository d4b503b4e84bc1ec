"""Names, key constraints and constraint validation for the ten core warehouse tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.constraints import Constraints, ForeignKey, find_violations
from blotter.operators.dictionaries import LABEL_KINDS
from blotter.operators.facts import FACT_COLUMNS
from blotter.operators.ids import rebalance
from blotter.session import run_concurrently

DIM_BOROUGH = "dim_borough"
DIM_GEOGRAPHY = "dim_geography"
DIM_DATE = "dim_date"
DIM_POPULATION = "dim_population"
DIM_WEATHER = "dim_weather"
DICTIONARIES = {kind: f"dict_{kind}" for kind in LABEL_KINDS}
DIM_CRIME = "dim_crime"
FACT_CRIME = "fact_crime"

# Published with the core tables: facts missing weather or population, and incidents missing only a calendar month.
QUARANTINED_FACTS = "quarantined_facts"
WAITING_INCIDENTS = "waiting_incidents"

# Ingestion state, persisted so that the raw feeds never need to be reread.
CASE_FILES = "case_files"
STREET_MONTHS = "street_months"
RECEIPTS = "delivery_receipts"
JOURNAL = "delivered_rows"

# Withdrawn deliveries, individual cases removed from a delivery, and the generated ids retired with them.
WITHDRAWALS = "withdrawn_deliveries"
SUPERSEDED_CASES = "struck_cases"
RETIRED_IDS = "retired_ids"

# Partition column for all incident tables.
MONTH_COLUMN = "crime_date"

LABEL_ID_COLUMNS = tuple(f"{kind}_id" for kind in LABEL_KINDS)
DIM_CRIME_COLUMNS = (
    "crime_id",
    "source_id",
    "force_name",
    *LABEL_ID_COLUMNS,
    MONTH_COLUMN,
)

# Label ids are denormalised onto the fact table so that reports never need to join the two large tables.
STORED_FACT_COLUMNS = (
    *FACT_COLUMNS,
    "year",
    "force_name",
    *LABEL_ID_COLUMNS,
    "outcome_date",
)
HELD_FACT_COLUMNS = (*STORED_FACT_COLUMNS, "reason")

# Data types of the non-string columns in the incident tables.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("crime_date", "outcome_date", "year", *LABEL_ID_COLUMNS), "integer"
    ),
    **dict.fromkeys(("borough_id", "weather_id", "pop_id"), "long"),
}

# Population and weather use their natural keys because the derived ids are null on overflow.
CONSTRAINTS = {
    DIM_BOROUGH: Constraints(["borough_id"], ["grid_id"]),
    DIM_GEOGRAPHY: Constraints(
        ["lsoa_code"],
        ["borough_id"],
        [ForeignKey("borough_id", DIM_BOROUGH, "borough_id")],
    ),
    DIM_DATE: Constraints(["date_key"]),
    DIM_POPULATION: Constraints(
        ["borough_id", "year"],
        ["population"],
        [ForeignKey("borough_id", DIM_BOROUGH, "borough_id")],
    ),
    DIM_WEATHER: Constraints(
        ["date_key", "grid_id"], [], [ForeignKey("date_key", DIM_DATE, "date_key")]
    ),
    **{table: Constraints(["label_id"], ["label"]) for table in DICTIONARIES.values()},
    DIM_CRIME: Constraints(
        ["crime_id"],
        LABEL_ID_COLUMNS,
        [
            ForeignKey(f"{kind}_id", table, "label_id")
            for kind, table in DICTIONARIES.items()
        ],
    ),
    FACT_CRIME: Constraints(
        ["crime_id"],
        ["crime_date", "lsoa_code"],
        [
            ForeignKey("crime_id", DIM_CRIME, "crime_id"),
            ForeignKey("crime_date", DIM_DATE, "date_key"),
            ForeignKey("lsoa_code", DIM_GEOGRAPHY, "lsoa_code"),
            ForeignKey("weather_id", DIM_WEATHER, "weather_id"),
            ForeignKey("pop_id", DIM_POPULATION, "pop_id"),
        ],
    ),
}


class ConstraintError(ValueError):
    """Raised when a table violates a key or not-null constraint."""


def build_incident_schema(columns: Iterable[str]) -> StructType:
    """Build the schema for an incident table with the given columns."""
    schema = StructType()
    for column in columns:
        schema.add(column, _COLUMN_TYPES.get(column, "string"))
    return schema


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows for a write partitioned by month. Adaptive query execution splits oversized partitions."""
    return rebalance(df, MONTH_COLUMN)


def check_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str] | None = None
) -> None:
    """Raise ``ConstraintError`` if any of the named tables (all by default) violates a constraint.

    A foreign key is checked only if its parent table is in ``tables``. Inside a transaction, the
    error aborts the commit, so none of its tables are published.
    """

    def collect_violations(group: set[str], by_hash: bool) -> list[Row]:
        violations = find_violations(
            tables, {name: CONSTRAINTS[name] for name in sorted(group)}, by_hash
        )
        summary = (
            violations.groupBy("constraint")
            .agg(F.sum("row_count"), F.min("value"))
            .collect()
        )
        return (
            collect_violations(group, by_hash=False) if summary and by_hash else summary
        )

    # The two large tables share one shuffle of hashed ids. Run it separately so it need not wait for small-table planning.
    selected = set(names or tables)
    large_tables = {DIM_CRIME, FACT_CRIME}
    checks = [
        partial(collect_violations, group, group <= large_tables)
        for group in (selected & large_tables, selected - large_tables)
        if group
    ]
    failures = [
        row
        for rows in run_concurrently(tables[min(selected)].sparkSession, checks)
        for row in rows
    ]
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{name} fails for {count} rows, such as {value}"
                for name, count, value in sorted(failures)
            )
        )


def check_additions(
    read: Callable[[str], DataFrame], added: Mapping[str, DataFrame]
) -> None:
    """Validate only the added rows, against each other and against the stored parent tables."""
    parent_tables = {
        foreign_key.parent
        for name in added
        for foreign_key in CONSTRAINTS[name].foreign_keys
    }
    check_tables(
        {**{name: read(name) for name in parent_tables - added.keys()}, **added}, added
    )
