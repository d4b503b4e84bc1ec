"""Streaming jobs that track each incident's final outcome and all outcomes reached within a year of a report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.months import month_diff, parse_month
from blotter.functions.text import normalise_text
from blotter.operators.incidents import NO_OUTCOME
from blotter.operators.outcomes import OUTCOME_GROUPING, OUTCOME_KEY
from blotter.plans.incremental.cases import accumulate, accumulate_batch
from blotter.plans.incremental.outcomes import merge_outcomes
from blotter.sources.schemas import OUTCOME
from blotter.sources.store import TableStore, Transaction
from blotter.streaming.inbox import Inbox

LIVE_OUTCOMES = "live_outcomes"
OUTCOME_MATCHES = "outcome_matches"

# Distinct dated report and outcome events from all processed batches.
_EVENTS_TABLE = "match_sightings"


def start_latest_outcomes(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Start a query that maintains the final outcomes in ``live_outcomes``. Each batch upserts only its own ids."""
    return inbox.start(
        LIVE_OUTCOMES,
        inbox.outcomes(),
        "append",
        store,
        partial(merge_outcomes, table=LIVE_OUTCOMES),
    )


def _extract_events(rows: DataFrame) -> DataFrame:
    """Return the distinct dated report and outcome events for each id. Reports have a null ``outcome``."""
    label = when(
        col("feed") == OUTCOME, normalise_text(coalesce("outcome", lit(NO_OUTCOME)))
    )
    events_df = rows.select(
        *OUTCOME_KEY,
        parse_month("month_text").alias("date_key"),
        label.alias("outcome")
    )
    return events_df.filter("crime_id IS NOT NULL AND date_key IS NOT NULL").distinct()


def _find_new_matches(events_df: DataFrame, max_months: int) -> DataFrame:
    """Return the matches not yet emitted, i.e. those where the report or the outcome is flagged ``is_new``.

    The number of events per id is bounded by its distinct months and labels, regardless of its row count.
    """
    reports_df = events_df.filter("outcome IS NULL").selectExpr(
        *OUTCOME_KEY, "date_key AS crime_date", "is_new AS new_report"
    )
    outcomes_df = events_df.filter("outcome IS NOT NULL").withColumnRenamed(
        "date_key", "outcome_date"
    )
    return (
        reports_df.join(outcomes_df, list(OUTCOME_KEY))
        .withColumn("months_between", month_diff("crime_date", "outcome_date"))
        .filter(
            col("months_between").between(0, max_months) & expr("new_report OR is_new")
        )
        .selectExpr(
            *OUTCOME_KEY, "crime_date", "outcome_date", "outcome", "months_between"
        )
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def merge_matches(
    transaction: Transaction, rows: DataFrame, max_months: int = 12
) -> None:
    """Append new report-outcome matches, found within the batch or against previously stored events."""
    existing_df, batch_df = accumulate_batch(
        transaction, _EVENTS_TABLE, _extract_events(rows), OUTCOME_GROUPING, _distinct
    )
    combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    events_df = combined_df.groupBy(*batch_df.columns).agg(
        F.min("is_new").alias("is_new")
    )
    accumulate(
        transaction,
        OUTCOME_MATCHES,
        _find_new_matches(events_df, max_months),
        OUTCOME_GROUPING,
        _distinct,
    )


def start_outcome_match(
    inbox: Inbox, store: TableStore, max_months: int = 12
) -> StreamingQuery:
    """Start a query that matches each report to its incident's outcomes dated 0 to ``max_months`` months later.

    Each match is appended to ``outcome_matches`` exactly once. Either side may arrive first and arbitrarily late,
    so state can never be evicted. A stream-stream join would buffer every duplicate row and send all rows for a
    hot key to one task, so deduplicated events are persisted in the store instead.
    """
    return inbox.start(
        OUTCOME_MATCHES,
        inbox.rows(),
        "append",
        store,
        partial(merge_matches, max_months=max_months),
    )
