"""Entry point for running a streaming job by its target table name."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.plans.incremental.efficiency import CURRENT_EFFICIENCY
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.store import TableStore
from blotter.streaming.facts import LIVE_FACTS, start_fact_load, start_police_efficiency
from blotter.streaming.inbox import RETAINED_VERSIONS, Inbox
from blotter.streaming.monitor import DELIVERY_HEALTH, start_delivery_monitor
from blotter.streaming.outcomes import (
    LIVE_OUTCOMES,
    OUTCOME_MATCHES,
    start_latest_outcomes,
    start_outcome_match,
)


def follow_inbox(
    spark: SparkSession,
    folder: str,
    inbox: str,
    output_dir: str,
    table: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    files_per_batch: int | None = None,
    interval: str | None = None,
    file_format: str = "parquet",
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
    screen_files: bool = False,
    keep_versions: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Incrementally update a table in ``output_dir`` from the ``parquet`` or ``csv`` files arriving in ``inbox``.

    ``table`` is live_facts, live_outcomes, outcome_matches, current_efficiency or delivery_health,
    and ``folder`` holds the lookups. Without an ``interval``, the job processes the available files and returns
    the table, or an empty DataFrame if no files have arrived; a rerun resumes from the checkpoint. With an
    ``interval``, it runs until stopped. Set ``as_of`` later than the last expected month.

    With ``screen_files``, duplicate files are skipped regardless of name, and files that partially
    overlap loaded rows are rejected; ``intake_log`` lists them. Files written by this run are
    deleted once they have been superseded for more than ``keep_versions`` batches.
    """
    calendar = Calendar(start, as_of)
    jobs_by_table = {
        LIVE_FACTS: partial(start_fact_load, folder=folder, calendar=calendar),
        LIVE_OUTCOMES: start_latest_outcomes,
        OUTCOME_MATCHES: start_outcome_match,
        CURRENT_EFFICIENCY: partial(
            start_police_efficiency, folder=folder, calendar=calendar
        ),
        DELIVERY_HEALTH: start_delivery_monitor,
    }
    if table not in jobs_by_table:
        raise ValueError(f"table must be one of {', '.join(jobs_by_table)}.")
    store = TableStore(spark, output_dir)
    source = Inbox(
        spark,
        inbox,
        forces,
        files_per_batch,
        interval,
        file_format,
        screen_files,
        keep_versions,
    )
    jobs_by_table[table](source, store).awaitTermination()
    return store.read(table) if table in store else spark.range(0).select()
