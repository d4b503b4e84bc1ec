"""Incrementally refresh the efficiency mart and report which published figures were restated."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.categories import with_categories, with_deciding_category
from blotter.operators.dictionaries import OUTCOME_KINDS
from blotter.operators.incidents import (
    combine_cases,
    get_located_incidents,
    with_same_force_outcome,
)
from blotter.operators.marts import (
    BOROUGH_MONTH,
    MART_KEY,
    OUTCOME_COUNTS,
    build_efficiency_mart,
    outcome_totals,
)
from blotter.plans.incremental.cases import merge_cases
from blotter.plans.incremental.deliveries import (
    apply_once,
    pending_deliveries,
    receipts_name,
)
from blotter.plans.warehouse.model import DerivedWarehouse, warn_outside_calendar
from blotter.session import run_concurrently
from blotter.sources.feeds import FileSubsetFeeds, Feeds
from blotter.sources.schemas import DEFAULT_FORCES, DIMENSION_SCHEMAS
from blotter.sources.store import TableStore, Transaction

CURRENT_EFFICIENCY = "current_efficiency"

# Borough-months whose counts changed in the latest refresh. Empty after the initial load.
RESTATEMENTS = "efficiency_restatements"

_CASES_TABLE = "efficiency_cases"
_PANEL_TABLE = "efficiency_panel"


def _get_lookup_dependencies(source: DerivedWarehouse) -> dict:
    """Return the lookup fingerprint and calendar range, which the counts depend on in addition to the cases."""
    return {
        "fingerprint": source.feeds.fingerprint([*DIMENSION_SCHEMAS, "label_rules"]),
        "months": [source.calendar.first, source.calendar.last],
    }


def _aggregate_signed_counts(cases: DataFrame, source: DerivedWarehouse) -> DataFrame:
    """Aggregate cases into borough-month counts, adding or subtracting each case according to its ``sign``."""
    incidents = with_same_force_outcome(get_located_incidents(cases)).withColumn(
        "incidents", expr("incidents * sign")
    )
    facts = with_deciding_category(
        with_categories(source.facts_among(incidents), source.rules, OUTCOME_KINDS)
    )
    return facts.groupBy(*BOROUGH_MONTH).agg(*outcome_totals())


def _apply_count_deltas(
    panel: DataFrame, revised_cases: DataFrame, source: DerivedWarehouse
) -> DataFrame:
    """Adjust the stored counts by subtracting each revised case's old contribution and adding its new one."""
    signed_cases = revised_cases.selectExpr(
        "crime_id",
        "generated",
        "stack(2, report, report_rows, outcomes, 1, before.report, before.report_rows, before.outcomes, -1)"
        " AS (report, report_rows, outcomes, sign)",
    )
    deltas = _aggregate_signed_counts(signed_cases, source)
    return (
        deltas.unionByName(panel.selectExpr(*deltas.columns))
        .groupBy(*BOROUGH_MONTH)
        .agg(*(F.sum(column).alias(column) for column in OUTCOME_COUNTS))
        .filter("facts > 0")
    )


def find_restated_months(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the borough-months that were inserted, deleted or had a count updated between two outcome panels."""
    old_counts, new_counts = (
        panel.selectExpr(
            *MART_KEY, *(f"{column} AS {prefix}_{column}" for column in OUTCOME_COUNTS)
        )
        for prefix, panel in (("old", old_panel), ("new", new_panel))
    )
    action = (
        when(isnull("old_facts"), "insert")
        .when(isnull("new_facts"), "delete")
        .otherwise("update")
    )
    joined = old_counts.join(new_counts, list(MART_KEY), "full")
    changed = joined.filter(
        " OR ".join(
            f"old_{column} IS DISTINCT FROM new_{column}" for column in OUTCOME_COUNTS
        )
    )
    return changed.select(
        *MART_KEY, action.alias("action"), *joined.columns[len(MART_KEY) :]
    )


def refresh_efficiency(
    transaction: Transaction,
    rows: DataFrame,
    folder: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    calendar: Calendar = Calendar(),
) -> None:
    """Refresh the stored mart with newly delivered rows, using the lookups and rules in ``folder``.

    Only the affected cases are aggregated, and the deltas are merged into the stored borough-month counts.
    A late-arriving outcome restates its incident's month, and a correction can move an incident to another month.
    If a lookup, a rule or the calendar has changed since the last refresh, the counts are fully recomputed.
    """
    source = DerivedWarehouse(Feeds(transaction.store.spark, folder, forces), calendar)
    old_panel = transaction.read(_PANEL_TABLE) if _PANEL_TABLE in transaction else None
    merge_task = partial(
        merge_cases, transaction, _CASES_TABLE, rows, source.feeds.forces
    )
    revised_cases, dependencies, _ = run_concurrently(
        source.feeds.spark,
        [
            merge_task,
            partial(_get_lookup_dependencies, source),
            partial(warn_outside_calendar, rows, calendar),
        ],
    )
    if transaction.noted(_PANEL_TABLE) == dependencies:
        counts = _apply_count_deltas(old_panel, revised_cases, source)
    else:
        cases = combine_cases(transaction.read(_CASES_TABLE), source.feeds.forces)
        counts = _aggregate_signed_counts(cases.withColumn("sign", lit(1)), source)
    panel = transaction.replace(_PANEL_TABLE, source.panel(counts))
    transaction.note(_PANEL_TABLE, **dependencies)
    tables = {CURRENT_EFFICIENCY: build_efficiency_mart(panel)}
    if old_panel is None:
        transaction.create(RESTATEMENTS, find_restated_months(panel, panel).schema)
    else:
        tables[RESTATEMENTS] = find_restated_months(old_panel, panel)
    run_concurrently(
        source.feeds.spark,
        [partial(transaction.replace, name, df) for name, df in tables.items()],
    )


def efficiency_mart_refresh(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    forces: Sequence[str] = DEFAULT_FORCES,
    cutoff: date = date(2016, 7, 1),
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the efficiency mart as of ``cutoff``, refresh it with the later rows, and return the restatements.

    Subsequent runs ingest only new files. A changed rule, lookup or calendar restates the mart even without new files.
    """
    source = DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of))
    feeds = source.feeds
    store = TableStore(spark, output_dir)
    refresh = partial(
        refresh_efficiency, folder=folder, forces=forces, calendar=source.calendar
    )
    deliveries = pending_deliveries(
        store, receipts_name(store, CURRENT_EFFICIENCY, feeds), feeds, [cutoff]
    )
    for delivery in deliveries:
        apply_once(store, delivery, refresh)
    if not deliveries and store.latest().notes[
        _PANEL_TABLE
    ] != _get_lookup_dependencies(source):
        with store.transaction() as transaction:
            refresh(transaction, FileSubsetFeeds(feeds, {}).rows())
    return store.read(RESTATEMENTS)
