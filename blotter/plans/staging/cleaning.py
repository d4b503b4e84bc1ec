"""Cleaning jobs for incidents, outcomes and weather readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, when

from blotter.operators.incidents import (
    INCIDENT_COLUMNS,
    TIMELINE_COLUMNS,
    case_files,
    is_identifiable,
    has_location,
    explode_incidents,
    get_located_incidents,
    get_deduplicated_reports,
    with_same_force_outcome,
)
from blotter.operators.outcomes import get_final_outcomes, build_outcome_spells
from blotter.operators.weather import (
    aggregate_monthly_readings,
    parse_readings,
    find_invalid_readings,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.store import TableStore

CLEAN_INCIDENTS = "clean_incidents"
CLEAN_OUTCOMES = "clean_outcomes"
UNLOCATED_INCIDENTS = "unlocated_incidents"


def clean_incidents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
) -> DataFrame:
    """Stage one row per incident with a location, from the street feeds of all forces.

    Anti-social reports without an id get a generated one, and other reports without an id are dropped.
    Rows are deduplicated by id; if the retained row has no area it is written to
    ``unlocated_incidents``. The number of rows each rule dropped is logged and recorded in the store.
    """
    street = Feeds(spark, folder, forces).street()
    deduplicated = explode_incidents(
        get_deduplicated_reports(case_files(street))
    ).selectExpr(*INCIDENT_COLUMNS)
    target_table = when(has_location(), CLEAN_INCIDENTS).otherwise(UNLOCATED_INCIDENTS)
    columns_by_table = dict.fromkeys(
        (CLEAN_INCIDENTS, UNLOCATED_INCIDENTS), INCIDENT_COLUMNS
    )
    input_counts = street.agg(count("*"), count_if(is_identifiable()))
    with TableStore(spark, output_dir).transaction() as transaction:
        write = partial(transaction.split, deduplicated, target_table, columns_by_table)
        staged, (delivered_count, identified_count) = run_concurrently(
            spark, [write, input_counts.first]
        )
        clean_count, unlocated_count = run_concurrently(
            spark, [staged[CLEAN_INCIDENTS].count, staged[UNLOCATED_INCIDENTS].count]
        )
        transaction.note(
            CLEAN_INCIDENTS,
            delivered=delivered_count,
            without_id=delivered_count - identified_count,
            repeated_id=identified_count - clean_count - unlocated_count,
            without_area=unlocated_count,
            kept=clean_count,
        )
    return staged[CLEAN_INCIDENTS]


def clean_outcomes(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
) -> DataFrame:
    """Stage the final outcome for each incident id and force: the one with the latest month."""
    outcomes = get_final_outcomes(Feeds(spark, folder, forces).outcomes())
    return TableStore(spark, output_dir).publish(CLEAN_OUTCOMES, outcomes)


def incident_timeline(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return each cleaned incident with its first and final outcomes, and the months until the final one."""
    feeds = Feeds(spark, folder, forces)
    incidents = get_located_incidents(case_files(feeds.rows(), feeds.forces))
    return explode_incidents(with_same_force_outcome(incidents)).selectExpr(
        *TIMELINE_COLUMNS
    )


def outcome_history(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
) -> DataFrame:
    """Store each incident's successive outcomes as validity intervals from ``valid_from`` to ``valid_to``."""
    intervals = build_outcome_spells(Feeds(spark, folder, forces).outcomes()).drop(
        "next_outcome"
    )
    return TableStore(spark, output_dir).publish("outcome_history", intervals)


def weather_series(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the weather feeds into a keyed monthly series, reporting duplicate, conflicting and invalid readings.

    Rows with an invalid month, grid or reading are stored in ``quarantined_readings``.
    """
    readings = parse_readings(Feeds(spark, folder).weather())
    TableStore(spark, output_dir).publish(
        "quarantined_readings", find_invalid_readings(readings)
    )
    return aggregate_monthly_readings(readings)
