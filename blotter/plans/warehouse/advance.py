"""Advance a stored warehouse's calendar to a later as-of date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from blotter.operators.calendar import Calendar
from blotter.operators.facts import with_borough
from blotter.operators.reshape import union_all
from blotter.plans.warehouse.dimensions import (
    DIMENSION_TABLES,
    POPULATION_CONFLICTS,
    WEATHER_CONFLICTS,
    write_calendar,
    write_dimension,
)
from blotter.plans.warehouse.incidents import (
    NO_POPULATION,
    OUTSIDE_CALENDAR,
    note_waiting,
    write_fact_candidates,
)
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    StoredWarehouse,
    record_warehouse_settings,
    require_warehouse,
)
from blotter.plans.warehouse.tables import (
    CONSTRAINTS,
    DIM_CRIME,
    DIM_DATE,
    DIM_POPULATION,
    DIM_WEATHER,
    FACT_CRIME,
    MONTH_COLUMN,
    QUARANTINED_FACTS,
    WAITING_INCIDENTS,
    check_additions,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.store import TableStore, Transaction


def _extend_dimension(
    transaction: Transaction, source: DerivedWarehouse, name: str
) -> None:
    """Insert rows with a new primary key. Existing rows are not updated, because published metrics depend on them."""
    existing = transaction.read(name)
    new_rows = DIMENSION_TABLES[name](source).join(
        existing, list(CONSTRAINTS[name].primary_key), "left_anti"
    )
    transaction.replace(name, existing.unionByName(new_rows))


def _release_held_incidents(
    transaction: Transaction, warehouse: StoredWarehouse
) -> DataFrame:
    """Re-evaluate held incidents, append those that now qualify to the fact table, and return the new facts."""
    held = union_all(
        map(transaction.read, (WAITING_INCIDENTS, QUARANTINED_FACTS))
    ).drop("reason")
    candidates = with_borough(held, warehouse.boroughs)
    return write_fact_candidates(
        transaction, candidates, warehouse, append=[FACT_CRIME], stored_by_month=True
    )[FACT_CRIME]


def summarize_fact_counts(store: TableStore, released: DataFrame) -> DataFrame:
    """Count, per month, the stored facts, the newly ``released`` ones among them, and held incidents by reason."""
    hold_reason = (
        when(col("reason") == OUTSIDE_CALENDAR, "held_calendar")
        .when(col("reason").contains(NO_POPULATION), "held_population")
        .otherwise("held_weather")
    )
    states = [
        (
            store.read(DIM_DATE).withColumnRenamed("date_key", MONTH_COLUMN),
            lit("in_calendar"),
        ),
        (store.read(FACT_CRIME), lit("stored_facts")),
        (released, lit("added_facts")),
        (store.read(WAITING_INCIDENTS), hold_reason),
        (store.read(QUARANTINED_FACTS), hold_reason),
    ]
    counted_states = (
        "stored_facts",
        "added_facts",
        "held_calendar",
        "held_population",
        "held_weather",
    )
    return (
        union_all(
            df.select(col(MONTH_COLUMN).alias("date_key"), state.alias("state"))
            for df, state in states
        )
        .groupBy("date_key")
        .agg(
            bool_or(col("state") == "in_calendar").alias("in_calendar"),
            *(count_if(col("state") == state).alias(state) for state in counted_states),
        )
    )


def advance_calendar(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    lookups: str | None = None,
) -> DataFrame:
    """Extend the warehouse in ``folder`` to ``as_of`` (default: today) and release held incidents that now qualify.

    New weather data and population years come from ``lookups``, by default the folder that the warehouse was
    loaded from. No street or outcome feed is read. Existing rows never change and the calendar never
    shrinks, so the job is idempotent. The result counts, per month, the facts stored and added, and the
    incidents still held because of a missing calendar month, population or weather, in that order of precedence.
    """
    store = TableStore(spark, folder)
    current = require_warehouse(store)
    calendar = Calendar(
        current.calendar.start, max(as_of or date.today(), current.calendar.as_of)
    )
    source = DerivedWarehouse(
        Feeds(spark, lookups or current.feeds.folder), calendar, current.boroughs
    )
    with store.transaction() as transaction:
        writes = [
            partial(write_calendar, transaction, calendar),
            *(
                partial(_extend_dimension, transaction, source, name)
                for name in (DIM_POPULATION, DIM_WEATHER)
            ),
            partial(write_dimension, transaction, source, POPULATION_CONFLICTS),
            partial(write_dimension, transaction, source, WEATHER_CONFLICTS),
        ]
        run_concurrently(spark, writes)
        updated = StoredWarehouse(transaction.read, current.feeds, calendar)
        released = _release_held_incidents(transaction, updated)

        months = [row[0] for row in released.select(MONTH_COLUMN).distinct().collect()]
        changed = {
            name: transaction.read(name)
            for name in (DIM_DATE, DIM_POPULATION, DIM_WEATHER)
        }
        changed |= {
            FACT_CRIME: released,
            DIM_CRIME: transaction.read(DIM_CRIME).filter(
                col(MONTH_COLUMN).isin(months)
            ),
        }
        check_additions(transaction.read, changed)
        note_waiting(transaction, calendar)
        record_warehouse_settings(transaction, updated, current.feeds.forces)
    return summarize_fact_counts(store, released)
