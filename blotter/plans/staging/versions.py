"""Incident version history, for reproducing results as of any past date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.incidents import TIMELINE_COLUMNS
from blotter.operators.versions import (
    build_incident_states,
    is_known_on,
    explode_incident_states,
    find_overlapping_versions,
)
from blotter.plans.warehouse.model import open_warehouse
from blotter.plans.warehouse.tables import ConstraintError
from blotter.sources.store import TableStore

INCIDENT_VERSIONS = "incident_versions"


def incident_versions(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] | None = None,
) -> DataFrame:
    """Store every version of each incident (SCD Type 2), valid from its delivery date until it is superseded.

    Rows delivered on the same day are applied together. Duplicates and rows that change nothing create no version.
    The current versions equal the incident timeline. Nothing is published if two versions of an incident overlap.
    """
    warehouse = open_warehouse(spark, folder, forces)
    versions = explode_incident_states(
        build_incident_states(warehouse.delivered_rows(), warehouse.feeds.forces)
    )
    with TableStore(spark, output_dir).transaction() as transaction:
        stored = transaction.replace(INCIDENT_VERSIONS, versions)
        if overlap := find_overlapping_versions(
            stored.select("crime_id", "known_from", "known_to")
        ).first():
            raise ConstraintError(
                f"The versions of {overlap.crime_id} overlap after {overlap.known_from}."
            )
    return stored


def timeline_as_of(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return the incident timeline as of the end of ``day``, reading only the versions stored in ``folder``."""
    return (
        TableStore(spark, folder)
        .read(INCIDENT_VERSIONS)
        .filter(is_known_on(day))
        .select(*TIMELINE_COLUMNS)
    )
