"""Tests that streaming jobs match their batch equivalents across micro-batches, restarts and replays."""

import os
import time
from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans.specs import load_spec_sql
from blotter.sources.feeds import Feeds
from blotter.sources.flat_files import write_csv
from blotter.sources.schemas import DEFAULT_FORCES, feed_tables
from blotter.sources.store import TableStore
from blotter.streaming.inbox import Inbox
from blotter.streaming.outcomes import start_latest_outcomes
from blotter.streaming.runner import follow_inbox
from tests.made_up import (
    ASB,
    make_dirty_tables,
    outcome,
    report,
    write_table,
    write_tables,
)
from tests.support import assert_rows, sql_rows


def months_apart(start, end):
    return (end // 100 - start // 100) * 12 + end % 100 - start % 100


def every_match(folder):
    crime_months = defaultdict(set)
    for *case_key, month in sql_rows(
        folder,
        f"SELECT force_name, crime_id, crime_date FROM ({load_spec_sql('street_rows')})",
    ):
        crime_months[tuple(case_key)].add(month)
    outcomes = sql_rows(
        folder,
        f"SELECT force_name, crime_id, outcome_date, outcome_type FROM ({load_spec_sql('outcome_rows')})",
    )
    return {
        (
            force,
            crime_id,
            start,
            end,
            "none" if label is None else label.rstrip(" ").lower(),
            months_apart(start, end),
        )
        for force, crime_id, end, label in outcomes
        for start in crime_months[force, crime_id]
        if None not in (crime_id, start, end) and 0 <= months_apart(start, end) <= 12
    }


def every_delivery(folder):
    deliveries = defaultdict(list)
    for feed, month_col in (
        ("street_rows", "crime_date"),
        ("outcome_rows", "outcome_date"),
    ):
        for table, delivered_on, crime_id, date_key in sql_rows(
            folder,
            f"SELECT table_name, delivered_on, crime_id, {month_col} FROM ({load_spec_sql(feed)})",
        ):
            deliveries[table, delivered_on].append(
                (
                    crime_id,
                    date_key
                    and months_apart(
                        date_key, delivered_on.year * 100 + delivered_on.month
                    ),
                )
            )
    for delivery_key, rows in deliveries.items():
        lags = [lag for _, lag in rows if lag is not None]
        null_id_count = sum(crime_id is None for crime_id, _ in rows)
        late_count = sum(lag > 1 for lag in lags)
        yield *delivery_key, len(rows), null_id_count, len(rows) - len(
            lags
        ), late_count, max(lags, default=None)


EXPECTED = {
    "live_facts": lambda folder: sql_rows(folder, load_spec_sql("fact_crime")),
    "live_outcomes": lambda folder: sql_rows(folder, load_spec_sql("clean_outcomes")),
    "current_efficiency": lambda folder: sql_rows(
        folder, load_spec_sql("police_efficiency")
    ),
    "outcome_matches": every_match,
    "delivery_health": every_delivery,
}


@pytest.fixture(scope="module")
def crashes():
    """Yield a dict mapping a store's folder to when its next commit should fail: ``before`` or ``after`` the write."""
    crash_points = {}
    write_commit = TableStore.write_commit

    def commit_with_fault_injection(store, commit):
        crash_point = crash_points.pop(store.folder, None)
        if crash_point != "before":
            write_commit(store, commit)
        if crash_point:
            raise OSError(f"crashed {crash_point} the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "write_commit", commit_with_fault_injection)
        yield crash_points


@pytest.mark.parametrize("table", EXPECTED)
def test_stream_matches_batch_after_each_restart(
    spark, messy, crashes, tmp_path, table
):
    """Ingest the dirty feeds in three chunks, failing just before the second's commit and just after the third's."""
    tables = make_dirty_tables()
    output_dir = str(tmp_path / "tables")
    run_stream = partial(
        follow_inbox,
        spark.newSession(),
        messy,
        str(tmp_path / "inbox"),
        output_dir,
        table,
    )
    delivered_tables = {**tables, **{name: [] for name in feed_tables(DEFAULT_FORCES)}}
    for chunk_index, crash_point in enumerate([None, "before", "after"]):
        for name in feed_tables(DEFAULT_FORCES):
            write_table(
                tmp_path / "inbox" / name / f"{chunk_index}.parquet",
                name,
                tables[name][chunk_index::3],
            )
            delivered_tables[name] += tables[name][chunk_index::3]
        if crash_point:
            crashes[output_dir] = crash_point
            with pytest.raises(StreamingQueryException, match=f"crashed {crash_point}"):
                run_stream()
        assert_rows(
            run_stream(),
            EXPECTED[table](
                write_tables(tmp_path / f"first {chunk_index + 1}", delivered_tables)
            ),
        )


def test_run_processes_multiple_batches_and_preserves_session_conf(
    spark, messy, tmp_path
):
    rows = make_dirty_tables()["metro_outcome"]
    original_conf = spark.conf.getAll
    for file_index in (0, 1):
        write_table(
            tmp_path / "inbox" / "metro_outcome" / f"{file_index}.parquet",
            "metro_outcome",
            rows[file_index::2],
        )
    result_df = follow_inbox(
        spark,
        messy,
        str(tmp_path / "inbox"),
        str(tmp_path / "tables"),
        "live_outcomes",
        files_per_batch=1,
    )
    assert_rows(
        result_df,
        [row for row in EXPECTED["live_outcomes"](messy) if row[0] == "metro"],
    )
    assert TableStore(spark, tmp_path / "tables").latest().number == 2
    assert spark.conf.getAll == original_conf


def test_stream_ingests_csv_files(spark, sample, tmp_path):
    for name in feed_tables(DEFAULT_FORCES):
        write_csv(Feeds(spark, sample).table(name), str(tmp_path / "inbox" / name))
    folders = str(tmp_path / "inbox"), str(tmp_path / "tables")
    assert_rows(
        follow_inbox(spark, sample, *folders, "live_facts", file_format="csv"),
        EXPECTED["live_facts"](sample),
    )


def test_extended_calendar_includes_later_months(spark, town, tmp_path):
    write_table(
        tmp_path / "inbox" / "city_street" / "1.parquet",
        "city_street",
        [report("a", "2031-05")],
    )
    folders = town().feeds.folder, str(tmp_path / "inbox"), str(tmp_path / "tables")
    assert (
        follow_inbox(spark, *folders, "live_facts", as_of=date(2040, 1, 1))
        .first()
        .pop_id
        == 20317
    )


def report_without_id(day: int) -> tuple:
    return report(None, crime_type=ASB, delivered=date(2016, 8, day))


def test_stream_vacuums_only_its_own_old_versions(spark, messy, tmp_path):
    store = TableStore(spark, tmp_path / "tables")
    other_run_dir = tmp_path / "tables" / "data" / "of another run"
    other_run_dir.mkdir(parents=True)
    for file_index in range(5):
        write_table(
            tmp_path / "inbox" / "city_outcome" / f"{file_index}.parquet",
            "city_outcome",
            [outcome("a")],
        )
    options = {"forces": ["city"], "files_per_batch": 1, "keep_versions": 1}
    result_df = follow_inbox(
        spark, messy, str(tmp_path / "inbox"), store.folder, "live_outcomes", **options
    )
    assert_rows(result_df, [("city", "a", 201607, "Fined", 5)])
    remaining_names = sorted(
        Path(path).name.partition("-")[0] for path in store.superseded_paths()
    )
    assert remaining_names == [
        "live_outcomes",
        "live_outcomes_revisions",
        other_run_dir.name,
    ]


def test_area_lookup_change_updates_previously_streamed_facts(spark, town, tmp_path):
    street_rows = [
        report("moved"),
        report("removed", area="N2"),
        report("added", area="X1"),
        report_without_id(1),
        report_without_id(2),
    ]
    updated_areas = [("N1", "South Vale 002A"), ("X1", "North Vale 003A")]
    folder = town(city_street=street_rows).feeds.folder
    inbox = tmp_path / "inbox"
    run_stream = partial(
        follow_inbox, spark, folder, str(inbox), str(tmp_path / "tables"), "live_facts"
    )
    write_table(inbox / "city_street" / "1.parquet", "city_street", street_rows[:-1])
    assert_rows(
        run_stream().select("source_id", "borough_id"),
        [("moved", 7), ("removed", 7), (None, 7)],
    )
    write_table(Path(folder, "area_lookup.parquet"), "area_lookup", updated_areas)
    write_table(inbox / "city_street" / "2.parquet", "city_street", street_rows[-1:])
    assert_rows(run_stream(), EXPECTED["live_facts"](folder))


def test_empty_inbox_returns_empty_result(spark, messy, tmp_path):
    assert follow_inbox(
        spark,
        messy,
        str(tmp_path / "inbox"),
        str(tmp_path / "tables"),
        "delivery_health",
    ).isEmpty()


def test_running_stream_ingests_new_files_regardless_of_mtime(spark, tmp_path):
    store = TableStore(spark, tmp_path / "tables")
    query = start_latest_outcomes(
        Inbox(spark, tmp_path / "inbox", ["city"], interval="100 milliseconds"), store
    )
    try:
        for file_count, mtime in ((1, time.time()), (2, 10**9)):
            staged_file = tmp_path / f"{file_count}.parquet"
            write_table(staged_file, "city_outcome", [outcome("a")])
            os.utime(staged_file, (mtime, mtime))
            staged_file.rename(tmp_path / "inbox" / "city_outcome" / staged_file.name)
            deadline = time.monotonic() + 120
            while (
                store.latest().number < file_count
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert_rows(
                store.read("live_outcomes"),
                [("city", "a", 201607, "Fined", file_count)],
            )
    finally:
        query.stop()


def test_restart_without_checkpoint_raises(spark, messy, tmp_path):
    with TableStore(spark, tmp_path / "tables").transaction() as transaction:
        transaction.mark_applied("stream live_outcomes")
    with pytest.raises(FileNotFoundError, match="_checkpoints"):
        follow_inbox(
            spark,
            messy,
            str(tmp_path / "inbox"),
            str(tmp_path / "tables"),
            "live_outcomes",
        )


def test_rejects_unknown_table(spark, messy, tmp_path):
    with pytest.raises(ValueError, match="live_facts"):
        follow_inbox(
            spark, messy, str(tmp_path / "inbox"), str(tmp_path / "tables"), "facts"
        )
