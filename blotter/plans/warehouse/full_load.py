"""Build the full warehouse from the raw feeds of all forces, in checkpointed, resumable steps."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from blotter import __version__
from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.dictionaries import encode_labels
from blotter.operators.ids import pack_ids
from blotter.operators.incidents import (
    CASE_KEY,
    build_case_batch,
    explode_incidents,
    get_located_incidents,
    with_same_force_outcome,
)
from blotter.operators.reshape import union_all, add_group_placeholders
from blotter.plans.incremental.receipts import (
    fingerprint_initial_load,
    build_receipts,
    deduplicate_initial_load,
)
from blotter.plans.warehouse.dimensions import (
    LOOKUP_TABLES,
    write_calendar,
    write_dimension,
)
from blotter.plans.warehouse.incidents import (
    FACT_TABLES,
    note_waiting,
    write_dim_crime,
    write_facts,
)
from blotter.plans.warehouse.journal import JOURNAL_TABLES, write_journal
from blotter.plans.warehouse.labels import merge_labels
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    StoredWarehouse,
    record_warehouse_settings,
)
from blotter.plans.warehouse.tables import (
    CASE_FILES,
    CONSTRAINTS,
    DICTIONARIES,
    DIM_CRIME,
    DIM_DATE,
    FACT_CRIME,
    QUARANTINED_FACTS,
    RECEIPTS,
    STREET_MONTHS,
    check_tables,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES, STREET, warehouse_inputs
from blotter.sources.store import TableStore, Transaction

# Bump when a step needs more data from earlier steps' files, to invalidate checkpoints with the old layout.
_DRAFT_LAYOUT_VERSION = 2


class LoadStopped(Exception):
    """Raised when the load stops after the requested table. Rerun the load to resume it."""


@dataclass(frozen=True)
class _LoadStep:
    """A single Spark write and the tables it produces."""

    tables: Sequence[str]
    write: Callable[[], object]


def _cleaning_steps(
    transaction: Transaction, source: DerivedWarehouse, screen_files: bool
) -> list[_LoadStep]:
    screened_fingerprints, rows = (
        deduplicate_initial_load(source.feeds)
        if screen_files
        else (None, source.feeds.rows())
    )
    street = rows.filter(col("feed") == STREET)

    def write_cases() -> None:
        transaction.accumulate(
            CASE_FILES,
            build_case_batch(rows, source.feeds.forces),
            CASE_KEY,
            afresh=True,
        )

    def write_receipts() -> None:
        fingerprints = (
            screened_fingerprints
            if screen_files
            else fingerprint_initial_load(source.feeds)
        )
        transaction.replace(
            RECEIPTS,
            build_receipts(fingerprints, transaction.store.next_batch(RECEIPTS)),
        )

    return [
        _LoadStep([CASE_FILES], write_cases),
        _LoadStep(
            [DIM_DATE, STREET_MONTHS],
            partial(write_calendar, transaction, source.calendar, street, afresh=True),
        ),
        _LoadStep([RECEIPTS], write_receipts),
        _LoadStep(
            JOURNAL_TABLES, partial(write_journal, transaction, rows, afresh=True)
        ),
        *(
            _LoadStep([name], partial(write_dimension, transaction, source, name))
            for name in LOOKUP_TABLES
        ),
    ]


def _build_timeline(transaction: Transaction) -> DataFrame:
    return with_same_force_outcome(get_located_incidents(transaction.read(CASE_FILES)))


def _dictionary_steps(
    transaction: Transaction, source: DerivedWarehouse
) -> list[_LoadStep]:
    write = partial(
        merge_labels, transaction, _build_timeline(transaction), afresh=True
    )
    return [_LoadStep(list(DICTIONARIES.values()), write)]


def _incident_steps(
    transaction: Transaction, source: DerivedWarehouse
) -> list[_LoadStep]:
    warehouse = StoredWarehouse(transaction.read, source.feeds, source.calendar)
    encoded = encode_labels(
        explode_incidents(_build_timeline(transaction)), warehouse.dictionaries
    )
    return [_LoadStep([DIM_CRIME], partial(write_dim_crime, transaction, encoded))]


def _fact_steps(transaction: Transaction, source: DerivedWarehouse) -> list[_LoadStep]:
    warehouse = StoredWarehouse(transaction.read, source.feeds, source.calendar)
    return [_LoadStep(list(FACT_TABLES), partial(write_facts, transaction, warehouse))]


def load_warehouse(
    source: DerivedWarehouse,
    store: TableStore,
    stop_after: str | None = None,
    screen_files: bool = False,
) -> None:
    """Write all tables in dependency order and validate their key constraints before publishing.

    Each completed table is checkpointed in the store. A later call with the same input files and
    calendar skips those tables; with different input it starts from scratch.
    ``stop_after`` names a table after which to raise ``LoadStopped``, e.g. at the end of a nightly batch window.
    """
    if stop_after not in (None, CASE_FILES, *CONSTRAINTS):
        raise ValueError(
            f"stop_after must be one of {', '.join([CASE_FILES, *CONSTRAINTS])}."
        )
    feeds = source.feeds
    inputs = warehouse_inputs(feeds.forces)
    checks = [partial(feeds.check_schemas, inputs), partial(feeds.fingerprint, inputs)]
    _, fingerprint = run_concurrently(store.spark, checks)
    resume_key = f"{__version__} {_DRAFT_LAYOUT_VERSION} {source.calendar} {fingerprint} {screen_files}"
    with store.transaction(resume_key) as transaction:

        def run_step(step: _LoadStep) -> None:
            if not all(transaction.has_saved(name) for name in step.tables):
                step.write()
                transaction.save_progress(step.tables)

        cleaning_steps = partial(_cleaning_steps, screen_files=screen_files)
        for plan_steps in (
            cleaning_steps,
            _dictionary_steps,
            _incident_steps,
            _fact_steps,
        ):
            steps = plan_steps(transaction, source)
            stop_index = next(
                (i + 1 for i, step in enumerate(steps) if stop_after in step.tables),
                None,
            )
            run_concurrently(
                store.spark, [partial(run_step, step) for step in steps[:stop_index]]
            )
            if stop_index:
                raise LoadStopped(f"Stopped after {stop_after} in {store.folder}.")
        check = partial(
            check_tables, {name: transaction.read(name) for name in CONSTRAINTS}
        )
        run_concurrently(
            store.spark, [check, partial(note_waiting, transaction, source.calendar)]
        )
        record_warehouse_settings(transaction, source, feeds.forces)
        transaction.mark_applied(RECEIPTS, store.next_batch(RECEIPTS))


def build_warehouse(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
    stop_after: str | None = None,
    screen_files: bool = False,
) -> DataFrame:
    """Build, validate and publish the ten warehouse tables, and return their stored and quarantined row counts.

    Nothing is published if a key constraint is violated. A rerun overwrites the tables, and a run that failed
    or was stopped by ``stop_after`` resumes from its last completed table. ``output_dir`` can
    then be passed as the ``folder`` of any report.

    With ``screen_files``, a feed file that only duplicates days from other files is logged as resent and skipped.
    Otherwise every row is loaded, because identical reports without an id are separate incidents.
    """
    store = TableStore(spark, output_dir)
    feeds = Feeds(spark, folder, forces)
    load_warehouse(
        DerivedWarehouse(feeds, Calendar(start, as_of)), store, stop_after, screen_files
    )
    tagged_dfs = [
        store.read(name).selectExpr(f"'{name}' AS table_name", "true AS is_stored")
        for name in CONSTRAINTS
    ]
    tagged_dfs.append(
        store.read(QUARANTINED_FACTS).selectExpr(
            f"'{FACT_CRIME}' AS table_name", "false AS is_stored"
        )
    )
    return (
        add_group_placeholders(
            union_all(tagged_dfs), [{"table_name": name} for name in CONSTRAINTS]
        )
        .groupBy("table_name")
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("quarantined_rows"),
        )
    )


def reconcile_facts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count fact rows, distinct ids, generated ids and incident dimension matches per force and month."""
    dimension_ids = pack_ids(dimension.selectExpr("crime_id", "true AS is_known"))
    return (
        pack_ids(
            facts.selectExpr(
                "crime_id",
                "force_name",
                "crime_date",
                "source_id IS NULL AS is_generated",
            )
        )
        .join(dimension_ids, "crime_id", "left")
        # The join output is already partitioned by id, so aggregating by id first avoids a second shuffle of the ids.
        .groupBy("crime_id", "force_name", "crime_date")
        .agg(
            count("*").alias("own"),
            count_if("is_generated").alias("made"),
            count("is_known").alias("found"),
        )
        .groupBy("force_name", "crime_date")
        .agg(
            F.sum("own").alias("fact_rows"),
            count("crime_id").alias("distinct_ids"),
            F.sum("made").alias("generated_ids"),
            F.sum("found").alias("matched_rows"),
        )
    )


def resume_warehouse_load(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the warehouse in two runs, stopping after the incident dimension, and reconcile their outputs.

    The second run uses only the raw feeds and the store. For each force and month, the result
    counts the stored facts, their distinct and generated ids, and their matches in the first run's dimension.
    """
    store = TableStore(spark, output_dir)
    calendar = Calendar(start, as_of)
    with suppress(LoadStopped):
        load_warehouse(
            DerivedWarehouse(Feeds(spark, folder, forces), calendar),
            store,
            stop_after=DIM_CRIME,
        )
    first_run_dimension = store.scan(store.latest().draft[DIM_CRIME])
    load_warehouse(
        DerivedWarehouse(Feeds(spark, folder, forces), calendar),
        TableStore(spark, store.folder),
    )
    return reconcile_facts(store.read(FACT_CRIME), first_run_dimension)
