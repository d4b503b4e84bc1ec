"""Tests for incremental delivery merges: corrections, replays and failures."""

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from blotter.plans.incremental.efficiency import (
    CURRENT_EFFICIENCY,
    efficiency_mart_refresh,
)
from blotter.plans.incremental.outcomes import CURRENT_OUTCOMES, late_outcome_merge
from blotter.plans.incremental.receipts import RewrittenDelivery
from blotter.plans.incremental.timeline import CURRENT_TIMELINE, delivery_merge
from blotter.plans.specs import load_spec_sql
from blotter.sources.schemas import DEFAULT_FORCES, feed_tables
from blotter.sources.store import TableStore
from tests.made_up import (
    ASB,
    DELIVERED,
    make_dirty_tables,
    outcome,
    report,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows, sql_rows


def test_successive_merges_match_full_timeline_recompute(spark, messy):
    timeline_df = delivery_merge(
        spark, messy, cutoffs=[date(year, 1, 1) for year in range(2013, 2018)]
    )
    assert_matches_sql(timeline_df, messy, load_spec_sql("incident_timeline"))


def test_later_runs_ingest_only_new_rows_regardless_of_cutoffs(spark, town, tmp_path):
    days = [date(2016, 8, 1), date(2016, 8, 2), date(2016, 9, 1)]
    street_rows = [report(None, crime_type=ASB, delivered=day) for day in days]
    runs = [
        ([], [], 0),
        (street_rows[:1], [], 1),
        (street_rows, days, 3),
        (street_rows, days[1:2], 3),
    ]
    for rows, cutoffs, expected_count in runs:
        folder = town(city_street=rows).feeds.folder
        assert (
            delivery_merge(spark, folder, str(tmp_path), cutoffs=cutoffs).count()
            == expected_count
        )
    with pytest.raises(ValueError, match="other forces"):
        delivery_merge(spark, folder, str(tmp_path), forces=["city"])


@pytest.mark.parametrize(
    ("cutoff", "changes"), [(DELIVERED, 1), (DELIVERED + timedelta(days=1), 0)]
)
def test_only_rows_on_or_after_cutoff_count_as_changes(spark, town, cutoff, changes):
    folder = town(city_street=[report("a")], city_outcome=[outcome("a")]).feeds.folder
    assert late_outcome_merge(spark, folder, cutoff=cutoff).count() == changes
    assert efficiency_mart_refresh(spark, folder, cutoff=cutoff).count() == changes


def test_outcome_merge_is_idempotent_and_matches_full_recompute(spark, messy, tmp_path):
    changes = collect_rows(late_outcome_merge(spark, messy, str(tmp_path)))
    assert_rows(late_outcome_merge(spark, messy, str(tmp_path)), changes)
    assert_matches_sql(
        TableStore(spark, tmp_path).read(CURRENT_OUTCOMES),
        messy,
        load_spec_sql("clean_outcomes"),
    )


def test_refresh_returns_diff_between_full_recomputes(spark, messy, tmp_path):
    tables = dict(make_dirty_tables())
    for name in feed_tables(DEFAULT_FORCES):
        tables[name] = [row for row in tables[name] if row[-1] < date(2016, 7, 1)]
    old, new = (
        {
            row[:3]: row[-3:]
            for row in sql_rows(folder, load_spec_sql("efficiency_counts"))
        }
        for folder in (write_tables(tmp_path / "earlier", tables), messy)
    )
    null_counts = (None, None, None)
    expected = [
        (
            *key,
            "insert" if key not in old else "delete" if key not in new else "update",
            *old.get(key, null_counts),
            *new.get(key, null_counts),
        )
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    ]
    assert {row[3] for row in expected} == {"insert", "delete", "update"}
    store = TableStore(spark, tmp_path / "mart")
    for _ in range(2):
        assert_rows(efficiency_mart_refresh(spark, messy, store.folder), expected)
        assert_matches_sql(
            store.read(CURRENT_EFFICIENCY), messy, load_spec_sql("police_efficiency")
        )


def test_refresh_of_empty_input_returns_no_changes(spark, empty):
    assert efficiency_mart_refresh(spark, empty).isEmpty()


def test_extending_calendar_backfills_new_months_from_stored_cases(
    spark, town, tmp_path
):
    folder = town(city_street=[report("june"), report("july", "2016-07")]).feeds.folder
    efficiency_mart_refresh(spark, folder, str(tmp_path), as_of=date(2016, 7, 1))
    write_table(
        Path(folder, "city_outcome.parquet"),
        "city_outcome",
        [outcome("other", delivered=date(2016, 9, 1))],
    )
    changes_df = efficiency_mart_refresh(
        spark, folder, str(tmp_path), as_of=date(2016, 9, 1)
    )
    assert_rows(changes_df.select("month", "action", "new_facts"), [(7, "insert", 1)])


def test_label_rule_change_updates_mart_without_new_deliveries(spark, town, tmp_path):
    folder = town(city_street=[report("a", outcome="Cautioned")]).feeds.folder
    efficiency_mart_refresh(spark, folder, str(tmp_path), cutoff=date.max)
    write_table(Path(folder, "label_rules.parquet"), "label_rules", [])
    changes_df = efficiency_mart_refresh(spark, folder, str(tmp_path))
    assert_rows(changes_df, [("North Vale", 2016, 6, "update", 1, 1, 0, 1, 0, 1)])


def corrupt_file(file: Path) -> None:
    """Zero out a test file, preserving its size and timestamps so that only a read detects the corruption."""
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("merge", "table", "batch_job"),
    [
        (partial(delivery_merge, cutoffs=[]), CURRENT_TIMELINE, "incident_timeline"),
        (
            partial(late_outcome_merge, cutoff=date.max),
            CURRENT_OUTCOMES,
            "clean_outcomes",
        ),
        (
            partial(efficiency_mart_refresh, cutoff=date.max),
            CURRENT_EFFICIENCY,
            "police_efficiency",
        ),
    ],
)
def test_two_part_delivery_is_merged_without_rereading_first_part(
    spark, messy, tmp_path, merge, table, batch_job
):
    tables = make_dirty_tables()
    folder = tmp_path / "raw tables"
    store = TableStore(spark, tmp_path / "store")
    for name in tables.keys() - set(feed_tables(DEFAULT_FORCES)):
        write_table(folder / f"{name}.parquet", name, tables[name])
    for part in (0, 1):
        files = {
            name: folder / f"{name}.parquet" / f"{part}.parquet"
            for name in feed_tables(DEFAULT_FORCES)
        }
        for name, file in files.items():
            write_table(file, name, tables[name][part::2])
        merge(spark, str(folder), store.folder)
        for file in files.values():
            corrupt_file(file)
    assert_matches_sql(store.read(table), messy, load_spec_sql(batch_job))


def test_rejects_file_rewritten_with_extra_rows_for_merged_date(spark, town, tmp_path):
    folder = town(city_outcome=[outcome("a")]).feeds.folder
    late_outcome_merge(spark, folder, str(tmp_path), cutoff=date.max)
    write_table(
        Path(folder, "city_outcome.parquet"),
        "city_outcome",
        [outcome("a"), outcome("b")],
    )
    with pytest.raises(RewrittenDelivery, match="2016-08-01 in .*city_outcome"):
        late_outcome_merge(spark, folder, str(tmp_path))
