"""Load the warehouse one police force at a time, without modifying previously loaded data."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.dictionaries import encode_labels
from blotter.operators.ids import pack_ids, unpack_ids
from blotter.operators.incidents import (
    CASE_KEY,
    INCIDENT_COLUMNS,
    build_case_batch,
    case_files,
    build_case_files_for_keys,
    has_location,
    explode_incidents,
    get_located_incidents,
    get_deduplicated_reports,
    with_same_force_outcome,
)
from blotter.operators.outcomes import get_final_outcomes
from blotter.operators.reshape import union_all
from blotter.plans.incremental.receipts import fingerprint_initial_load, build_receipts
from blotter.plans.staging.cleaning import (
    CLEAN_INCIDENTS,
    CLEAN_OUTCOMES,
    UNLOCATED_INCIDENTS,
)
from blotter.plans.warehouse.dimensions import (
    LOOKUP_TABLES,
    write_calendar,
    write_dimension,
)
from blotter.plans.warehouse.further_deliveries import merge_new_files
from blotter.plans.warehouse.incidents import (
    FACT_TABLES,
    note_waiting,
    write_dim_crime,
    write_facts,
)
from blotter.plans.warehouse.journal import write_journal
from blotter.plans.warehouse.labels import merge_labels
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    StoredWarehouse,
    record_warehouse_settings,
    find_stored_warehouse,
)
from blotter.plans.warehouse.tables import (
    CASE_FILES,
    CONSTRAINTS,
    DIM_CRIME,
    DIM_CRIME_COLUMNS,
    FACT_CRIME,
    MONTH_COLUMN,
    RECEIPTS,
    check_tables,
    build_incident_schema,
)
from blotter.session import run_concurrently
from blotter.sources.buckets import estimate_task_count
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import feed_tables, warehouse_inputs
from blotter.sources.store import TableStore, Transaction

# Incidents whose id is already used by a previously loaded force.
REJECTED_INCIDENTS = "rejected_incidents"


def _create_incident_tables(transaction: Transaction) -> None:
    for name, columns in {DIM_CRIME: DIM_CRIME_COLUMNS, **FACT_TABLES}.items():
        transaction.create(name, build_incident_schema(columns), [MONTH_COLUMN])


def _stage_cases(transaction: Transaction, feeds: Feeds, name: str) -> DataFrame:
    """Write a force's cleaned incidents to the staging table ``name``, and store and return its case files.

    An id counts as used even if the earlier force's report had no area. The stored ids are bucketed, so
    the join shuffles only the new force's ids, and the bucketed write reuses that shuffle.
    """
    batch = build_case_batch(feeds.rows(), feeds.forces)
    stored = (
        transaction.read(CASE_FILES)
        if CASE_FILES in transaction
        else case_files(feeds.street()).limit(0)
    )
    existing_keys = stored.filter("report_rows > 0").select(*CASE_KEY)
    rejected = build_case_files_for_keys(existing_keys, feeds.street()).withColumn(
        "is_taken", lit(True)
    )
    accepted_batch = replace(
        batch,
        deal=lambda n: batch.deal(n).join(
            existing_keys.hint("merge"), list(CASE_KEY), "left_anti"
        ),
    )
    added = transaction.accumulate(CASE_FILES, accepted_batch, CASE_KEY)
    incidents = explode_incidents(
        get_deduplicated_reports(union_all([added, rejected]))
    ).selectExpr(*INCIDENT_COLUMNS, "is_taken")
    target_table = (
        when(col("is_taken"), REJECTED_INCIDENTS)
        .when(has_location(), name)
        .otherwise(UNLOCATED_INCIDENTS)
    )
    table_columns = dict.fromkeys(
        (name, UNLOCATED_INCIDENTS, REJECTED_INCIDENTS), INCIDENT_COLUMNS
    )
    transaction.split(incidents, target_table, table_columns, append=table_columns)
    return added


def append_force(
    store: TableStore, folder: str, force: str, calendar: Calendar = Calendar()
) -> None:
    """Clean one force's feeds and append them to the warehouse, creating it if it does not exist.

    Adding a force leaves existing rows and label ids unchanged, and commits only if the new rows satisfy
    the key constraints. If the force is already loaded, any new files are merged incrementally.
    An existing warehouse keeps its own calendar.
    """
    existing = find_stored_warehouse(store)
    feeds = Feeds(store.spark, folder, [force])
    loaded_forces = existing.feeds.forces if existing else ()
    if force in loaded_forces:
        merge_new_files(store, feeds)
        return
    feeds.check_schemas(feed_tables([force]) if existing else warehouse_inputs([force]))
    source = existing or DerivedWarehouse(feeds, calendar)
    batch_no = store.next_batch(RECEIPTS)
    with store.transaction() as transaction:
        writes = [
            partial(_stage_cases, transaction, feeds, f"{force}_{CLEAN_INCIDENTS}"),
            partial(
                transaction.replace,
                f"{force}_{CLEAN_OUTCOMES}",
                get_final_outcomes(feeds.outcomes()),
            ),
            partial(
                write_calendar,
                transaction,
                source.calendar,
                feeds.street(),
                afresh=not existing,
            ),
            partial(
                transaction.append,
                RECEIPTS,
                build_receipts(fingerprint_initial_load(feeds), batch_no),
            ),
            partial(write_journal, transaction, feeds.rows(), afresh=not existing),
        ]
        if not existing:
            writes += [
                partial(write_dimension, transaction, source, name)
                for name in LOOKUP_TABLES
            ]
            _create_incident_tables(transaction)
        timeline = with_same_force_outcome(
            get_located_incidents(run_concurrently(store.spark, writes)[0])
        )
        encoded = encode_labels(
            explode_incidents(timeline), merge_labels(transaction, timeline)
        )
        warehouse = StoredWarehouse(transaction.read, source.feeds, source.calendar)
        added = {
            DIM_CRIME: write_dim_crime(transaction, encoded, append=True),
            FACT_CRIME: write_facts(transaction, warehouse, append=True),
        }
        lookups = {
            name: transaction.read(name) for name in CONSTRAINTS if name not in added
        }
        check_tables(lookups | added, added if existing else None)
        note_waiting(transaction, source.calendar)
        record_warehouse_settings(transaction, source, [*loaded_forces, force])
        transaction.mark_applied(RECEIPTS, batch_no)


def read_loaded_incidents(store: TableStore) -> DataFrame:
    """Return the stored incident dimension left-joined to the fact table."""
    facts = store.read(FACT_CRIME).selectExpr(
        "crime_id", "crime_date", "lsoa_code", "weather_id", "pop_id"
    )
    incidents, facts = pack_ids(store.read(DIM_CRIME).drop(MONTH_COLUMN)), pack_ids(
        facts
    )
    num_partitions = estimate_task_count(store.spark, incidents.count())
    if num_partitions > int(store.spark.conf.get("spark.sql.shuffle.partitions")):
        incidents, facts = (
            df.repartition(num_partitions, "crime_id") for df in (incidents, facts)
        )
    return unpack_ids(incidents.join(facts, "crime_id", "left"))


def load_first_force(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    force: str = "city",
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Initialise a warehouse from one force, including its dimensions and dictionaries."""
    store = TableStore(spark, output_dir)
    append_force(store, folder, force, Calendar(start, as_of))
    return read_loaded_incidents(store)


def append_second_force(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    force: str = "metro",
    first_force: str = "city",
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append another force to the warehouse, loading ``first_force`` beforehand if needed.

    Incidents whose id is already used by an earlier force are written to ``rejected_incidents``.
    """
    store = TableStore(spark, output_dir)
    append_force(store, folder, first_force, Calendar(start, as_of))
    append_force(store, folder, force)
    return read_loaded_incidents(store)
