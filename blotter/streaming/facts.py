"""Streaming loads for the fact table and the efficiency mart."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.calendar import Calendar
from blotter.operators.facts import FACT_COLUMNS
from blotter.operators.incidents import (
    combine_cases,
    explode_incidents,
    get_located_incidents,
    compute_timeline_changes,
)
from blotter.plans.incremental.cases import merge_cases
from blotter.plans.incremental.efficiency import CURRENT_EFFICIENCY, refresh_efficiency
from blotter.plans.incremental.timeline import apply_timeline_changes
from blotter.plans.warehouse.model import DerivedWarehouse, warn_outside_calendar
from blotter.plans.warehouse.tables import MONTH_COLUMN, rebalance_by_month
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.store import TableStore, Transaction
from blotter.streaming.inbox import Inbox

LIVE_FACTS = "live_facts"

_CASES_TABLE = "fact_cases"


def _merge_facts(
    transaction: Transaction,
    street: DataFrame,
    folder: str,
    forces: Sequence[str],
    calendar: Calendar,
) -> None:
    """Upsert the facts for a batch of street rows and delete those that no longer qualify.

    If the geography or calendar has changed since the last batch, rebuild the table from all stored cases.
    """
    source = DerivedWarehouse(Feeds(transaction.store.spark, folder, forces), calendar)
    tasks = [
        partial(merge_cases, transaction, _CASES_TABLE, street, forces),
        partial(source.feeds.fingerprint, ["area_lookup", "boroughs"]),
        partial(warn_outside_calendar, street, calendar),
    ]
    updated_cases, geography_fingerprint, _ = run_concurrently(
        source.feeds.spark, tasks
    )
    dimension_state = {
        "geography": geography_fingerprint,
        "months": [calendar.first, calendar.last],
    }
    if transaction.noted(LIVE_FACTS) == dimension_state:
        inserts_df, deletes_df = compute_timeline_changes(updated_cases)
        apply_timeline_changes(
            transaction,
            LIVE_FACTS,
            source.facts_among(inserts_df).selectExpr(*FACT_COLUMNS),
            deletes_df,
        )
    else:
        incidents_df = explode_incidents(
            get_located_incidents(combine_cases(transaction.read(_CASES_TABLE), forces))
        )
        transaction.replace(
            LIVE_FACTS,
            rebalance_by_month(
                source.facts_among(incidents_df).selectExpr(*FACT_COLUMNS)
            ),
            [MONTH_COLUMN],
        )
        transaction.note(LIVE_FACTS, **dimension_state)


def start_fact_load(
    inbox: Inbox, store: TableStore, folder: str, calendar: Calendar = Calendar()
) -> StreamingQuery:
    """Start a query that incrementally maintains ``live_facts`` from all street rows received.

    A later report for an id takes precedence only if it sorts first, in which case it replaces or deletes the
    stored fact. Generated ids are stable once written. Rows outside the calendar are counted in a warning.
    A change to the calendar, or to the geography in ``folder``, is applied to all existing facts in the next batch.
    """
    merge = partial(_merge_facts, folder=folder, forces=inbox.forces, calendar=calendar)
    return inbox.start(LIVE_FACTS, inbox.street(), "append", store, merge)


def start_police_efficiency(
    inbox: Inbox, store: TableStore, folder: str, calendar: Calendar = Calendar()
) -> StreamingQuery:
    """Start a query that incrementally maintains the ``current_efficiency`` mart, restating past months as needed.

    ``folder`` holds the lookups and rules. A restatement needs each case's contribution before the batch,
    which Spark's streaming state does not expose, so cases are persisted in the store, as in the batch refresh.
    """
    merge = partial(
        refresh_efficiency, folder=folder, forces=inbox.forces, calendar=calendar
    )
    return inbox.start(CURRENT_EFFICIENCY, inbox.rows(), "append", store, merge)
