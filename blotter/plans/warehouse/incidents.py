"""The two large tables: the incident dimension and the fact table."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from blotter.functions.text import join_matching_names
from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.dictionaries import LABEL_KINDS, encode_labels
from blotter.operators.facts import FACT_COLUMNS, with_population, with_weather
from blotter.operators.incidents import explode_incidents
from blotter.operators.joins import fits_broadcast
from blotter.plans.warehouse.labels import merge_labels
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    Warehouse,
    open_standalone_store,
    warn_outside_calendar,
)
from blotter.plans.warehouse.tables import (
    DIM_CRIME,
    DIM_CRIME_COLUMNS,
    FACT_CRIME,
    HELD_FACT_COLUMNS,
    LABEL_ID_COLUMNS,
    MONTH_COLUMN,
    QUARANTINED_FACTS,
    STORED_FACT_COLUMNS,
    WAITING_INCIDENTS,
    rebalance_by_month,
    check_additions,
    check_tables,
    build_incident_schema,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.scratch import passing_snapshots
from blotter.sources.store import Transaction

log = logging.getLogger(__name__)

# Reason codes for excluding an incident from the fact table.
OUTSIDE_CALENDAR = "outside_calendar"
NO_WEATHER = "no_weather"
NO_POPULATION = "no_population"

FACT_TABLES = {
    FACT_CRIME: STORED_FACT_COLUMNS,
    QUARANTINED_FACTS: HELD_FACT_COLUMNS,
    WAITING_INCIDENTS: HELD_FACT_COLUMNS,
}

# Incident columns required to build a fact row.
_FACT_INPUT_COLUMNS = (*DIM_CRIME_COLUMNS, "lsoa_code", "outcome_date")


def write_dim_crime(
    transaction: Transaction, encoded: DataFrame, append: bool = False
) -> DataFrame:
    """Write the incident dimension from an encoded timeline and return the written rows.

    In addition to the table's columns, the data files contain the columns that ``write_facts`` needs.
    """
    rows = rebalance_by_month(encoded.selectExpr(*_FACT_INPUT_COLUMNS))
    table_columns = {DIM_CRIME: DIM_CRIME_COLUMNS}
    return transaction.split(
        rows,
        lit(DIM_CRIME),
        table_columns,
        [MONTH_COLUMN],
        table_columns if append else (),
    )[DIM_CRIME]


def route_fact_candidates(candidates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a ``table`` column that assigns each fact candidate to one of the ``FACT_TABLES``.

    Candidates that would violate a foreign key are excluded from the fact table and given a ``reason``.
    """
    in_calendar = warehouse.calendar.covers(MONTH_COLUMN)
    missing_lookups = join_matching_names(
        {NO_WEATHER: ~col("has_weather"), NO_POPULATION: ~col("has_population")}
    )
    target_table = (
        when(~in_calendar, WAITING_INCIDENTS)
        .when(missing_lookups == "", FACT_CRIME)
        .otherwise(QUARANTINED_FACTS)
    )
    enriched = with_weather(
        with_population(candidates, warehouse.population), warehouse.weather
    )
    reason = when(in_calendar, missing_lookups).otherwise(OUTSIDE_CALENDAR)
    return enriched.select(
        *STORED_FACT_COLUMNS, reason.alias("reason"), target_table.alias("table")
    )


def split_facts_by_table(
    encoded: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build the rows for each of the ``FACT_TABLES`` from an encoded timeline."""
    candidates = route_fact_candidates(warehouse.candidates_among(encoded), warehouse)
    return {
        name: candidates.filter(col("table") == name).selectExpr(*columns)
        for name, columns in FACT_TABLES.items()
    }


def write_fact_candidates(
    transaction: Transaction,
    candidates: DataFrame,
    warehouse: Warehouse,
    append: Collection[str] = (),
    stored_by_month: bool = False,
) -> dict[str, DataFrame]:
    """Write fact candidates to the ``FACT_TABLES`` in one pass and return the rows written to each.

    Input that is already ``stored_by_month`` is rebalanced only if a lookup too large to broadcast forces a shuffle.
    """
    routed = route_fact_candidates(candidates, warehouse)
    if not (
        stored_by_month
        and all(
            map(
                fits_broadcast,
                (warehouse.areas, warehouse.population, warehouse.weather),
            )
        )
    ):
        routed = rebalance_by_month(routed)
    return transaction.split(routed, col("table"), FACT_TABLES, [MONTH_COLUMN], append)


def write_facts(
    transaction: Transaction, warehouse: Warehouse, append: bool = False
) -> DataFrame:
    """Route the incidents just written by ``write_dim_crime`` to the ``FACT_TABLES`` and return the accepted facts.

    The incidents are read back from the dimension's files, so the dimension and the facts share one shuffle.
    """
    incidents = transaction.read_unpublished(
        DIM_CRIME, build_incident_schema(_FACT_INPUT_COLUMNS)
    )
    candidates = warehouse.candidates_among(
        incidents.withColumn("crime_type", col("crime_type_id"))
    )
    written = write_fact_candidates(
        transaction,
        candidates,
        warehouse,
        FACT_TABLES if append else (),
        stored_by_month=True,
    )
    return written[FACT_CRIME]


def note_waiting(transaction: Transaction, calendar: Calendar) -> None:
    """Record counts of fact candidates outside the calendar in the commit metadata, and warn if there are any."""
    month = col(MONTH_COLUMN)
    counts = count_if(month < calendar.first), count_if(month > calendar.last)
    before, after = transaction.read(WAITING_INCIDENTS).agg(*counts).first()
    transaction.note(WAITING_INCIDENTS, before_calendar=before, after_calendar=after)
    if before or after:
        log.warning(
            "%d incidents before %d and %d after %d are no facts",
            before,
            calendar.first,
            after,
            calendar.last,
        )


def dim_crime(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
) -> DataFrame:
    """Load the label dictionaries and every incident that has a crime type, encoding its type and outcomes as ids."""
    timeline = DerivedWarehouse(Feeds(spark, folder, forces)).timeline
    with open_standalone_store(
        spark, output_dir
    ).transaction() as transaction, passing_snapshots(spark) as materialize:
        labelled = materialize(
            timeline.selectExpr(
                "crime_id",
                "source_id",
                "force_name",
                "generated",
                "incidents",
                *LABEL_KINDS
            )
        )
        encoded = encode_labels(
            explode_incidents(labelled),
            merge_labels(transaction, labelled, afresh=True),
        )
        stored = transaction.replace(
            DIM_CRIME,
            encoded.selectExpr(
                "crime_id", "source_id", "force_name", *LABEL_ID_COLUMNS
            ),
        )
        check_additions(transaction.read, {DIM_CRIME: stored})
    return stored.drop("force_name")


def fact_crime(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the incidents within the known geography and calendar, with foreign keys to weather and population."""
    source = DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of))
    facts = rebalance_by_month(source.facts(itemised=True).selectExpr(*FACT_COLUMNS))
    with open_standalone_store(spark, output_dir).transaction() as transaction:
        write = partial(transaction.replace, FACT_CRIME, facts, [MONTH_COLUMN])
        stored, _ = run_concurrently(
            spark,
            [
                write,
                lambda: warn_outside_calendar(source.feeds.street(), source.calendar),
            ],
        )
        check_tables({FACT_CRIME: stored})
    return stored
