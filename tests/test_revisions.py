"""Tests comparing delivery withdrawals, geography revisions and compaction to a full warehouse rebuild."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from blotter.plans.catalog import JOBS
from blotter.plans.specs import load_spec_sql
from blotter.plans.warehouse import geography
from blotter.plans.warehouse.advance import advance_calendar
from blotter.plans.warehouse.full_load import build_warehouse
from blotter.plans.warehouse.geography import preview_geography, revise_geography
from blotter.plans.warehouse.tables import (
    DICTIONARIES,
    LABEL_ID_COLUMNS,
    ConstraintError,
)
from blotter.plans.warehouse.withdrawals import withdraw_deliveries
from blotter.sources.schemas import DEFAULT_FORCES, feed_tables
from blotter.sources.store import TableStore
from tests.made_up import (
    ASB,
    make_dirty_tables,
    outcome,
    report,
    make_sample_tables,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, assert_same_warehouse

MONDAY = date(2016, 8, 1)
TUESDAY = date(2016, 8, 2)


def copy_warehouse(spark, warehouse_path: str, tmp_path: Path) -> TableStore:
    return TableStore(spark, shutil.copytree(warehouse_path, tmp_path / "a copy"))


def build_store(spark, folder: str) -> TableStore:
    store = TableStore(spark)
    build_warehouse(spark, folder, store.folder)
    return store


def write_selected_tables(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def test_withdrawal_matches_rebuild_from_remaining_rows(
    spark, messy_warehouse, tmp_path
):
    store = copy_warehouse(spark, messy_warehouse, tmp_path)
    tables = make_dirty_tables()
    feeds = ["city_street", "metro_outcome"]
    date_range = (date(2013, 1, 1), date(2016, 7, 1))
    remaining = {
        name: [
            row for row in tables[name] if not date_range[0] <= row[-1] <= date_range[1]
        ]
        for name in feeds
    }
    withdrawn_df = (
        withdraw_deliveries(spark, store.folder, feeds, *date_range)
        .groupBy("table_name")
        .sum("row_count")
    )
    assert_rows(
        withdrawn_df,
        [(name, len(tables[name]) - len(remaining[name])) for name in feeds],
    )

    commit = store.latest()
    folder = write_tables(tmp_path / "remaining", tables | remaining)
    withdraw_deliveries(spark, store.folder, feeds, *date_range)
    assert store.latest() == commit
    assert_same_warehouse(
        store,
        build_store(spark, folder),
        ["crime_id", *LABEL_ID_COLUMNS, *DICTIONARIES.values()],
    )
    for name in (
        "police_efficiency",
        "label_categories",
        "incident_versions",
        "incident_lookup",
        "row_fates",
    ):
        assert_matches_sql(JOBS[name](spark, store.folder), folder, load_spec_sql(name))


def test_geography_revision_matches_full_rebuild(spark, messy_warehouse, tmp_path):
    store = copy_warehouse(spark, messy_warehouse, tmp_path)
    tables = make_dirty_tables()
    areas = dict(tables["area_lookup"][1:]) | {
        "B1": "Minus 002A",
        "nowhere": "Bryn 009Z",
    }
    boroughs = {row[0]: row for row in tables["boroughs"][1:]}
    boroughs |= {
        10: (10, "No Weather", 555),
        3: (3, "Catal Mere", 102),
        11: (11, "Elsewhere", 101),
    }
    lookups = {"area_lookup": list(areas.items()), "boroughs": list(boroughs.values())}
    original_dim_crime = store.latest().tables["dim_crime"]

    changes_df = revise_geography(
        spark, store.folder, write_selected_tables(tmp_path / "lists", **lookups)
    )
    assert_rows(
        changes_df.select("change", "lsoa_code", "old_borough_id", "borough_id"),
        [
            *(
                ("area_added", code, None, borough)
                for code, borough in [("nowhere", 2), ("C2", 3), ("X3", 11)]
            ),
            *(
                ("area_moved", *move)
                for move in [("B1", 2, -7), ("A2", 1, 4), ("a1", 1, 4)]
            ),
            *(
                ("area_removed", code, borough, None)
                for code, borough in [("A1", 1), ("C1", 3)]
            ),
            ("borough_added", None, None, 11),
            ("borough_removed", None, 1, None),
            ("borough_renamed", None, 3, 3),
            ("grid_changed", None, 10, 10),
        ],
    )
    commit = store.latest()
    assert revise_geography(spark, store.folder, str(tmp_path / "lists")).isEmpty()
    assert store.latest() == commit and commit.tables["dim_crime"] == original_dim_crime
    advance_calendar(spark, store.folder, date(2018, 12, 15))
    assert_same_warehouse(
        store, build_store(spark, write_tables(tmp_path / "revised", tables | lookups))
    )


def test_geography_revision_reads_no_feeds_and_rejects_duplicate_keys(
    spark, town, tmp_path
):
    folder = town(city_street=[report("a", area="X1")]).feeds.folder
    store = build_store(spark, folder)
    boroughs = make_sample_tables()["boroughs"]
    for name in feed_tables(DEFAULT_FORCES):
        Path(folder, f"{name}.parquet").write_text("made unreadable for the test")
    areas = [("X1", "South Vale 009A"), ("X1", "North Vale 009A")]
    with pytest.raises(ConstraintError, match="unique lsoa_code"):
        revise_geography(
            spark,
            store.folder,
            write_selected_tables(
                tmp_path / "twice", area_lookup=areas, boroughs=boroughs
            ),
        )
    revise_geography(
        spark,
        store.folder,
        write_selected_tables(
            tmp_path / "once", area_lookup=areas[:1], boroughs=boroughs
        ),
    )
    assert_rows(
        store.read("fact_crime").select("crime_id", "weather_id", "pop_id"),
        [("a", 201606100, 20168)],
    )


def test_geography_preview_counts_affected_facts_without_committing(
    spark, town, tmp_path
):
    reports = [
        report("a"),
        report("b", "2013-01"),
        report("c", "2031-01"),
        *[report(None, "2016-07", "X1", ASB)] * 2,
    ]
    store = build_store(spark, town(city_street=reports).feeds.folder)
    areas = [
        ("N1", "South Vale 002A"),
        ("S1", "South Vale 001A"),
        ("X1", "North Vale 003A"),
    ]
    commit = store.latest()
    assert_rows(
        preview_geography(
            spark,
            store.folder,
            write_selected_tables(
                tmp_path, area_lookup=areas, boroughs=make_sample_tables()["boroughs"]
            ),
        ),
        [
            ("N1", "area_moved", 7, 8, 2, 201301, 201606),
            ("N2", "area_removed", 7, None, 0, None, None),
            ("X1", "area_added", None, 7, 2, 201607, 201607),
        ],
    )
    assert store.latest() == commit
