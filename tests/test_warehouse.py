"""Tests for full, resumed and incremental warehouse loads, and for reports built from the stored tables."""

import csv
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.plans.ad_hoc import run_sql
from blotter.plans.catalog import JOBS, JOBS_BY_SUBJECT
from blotter.plans.marts.dashboard import dashboard_export
from blotter.plans.specs import find_spec_files, load_spec_sql
from blotter.plans.warehouse import force_load, full_load
from blotter.plans.warehouse.force_load import append_force
from blotter.plans.warehouse.full_load import (
    LoadStopped,
    build_warehouse,
    load_warehouse,
)
from blotter.plans.warehouse.tables import ConstraintError
from blotter.sources.editions import export_path, read_export
from blotter.sources.schemas import SchemaError
from blotter.sources.store import TableStore
from tests.made_up import ASB, outcome, report, write_table
from tests.support import assert_matches_sql, assert_rows, collect_rows, sql_rows

# The jobs that accept a stored warehouse in place of the raw tables.
REPORTS = [
    *(
        job.__name__
        for subject in ("marts", "forecast", "analysis", "models")
        for job in JOBS_BY_SUBJECT[subject]
    ),
    "label_categories",
    "label_rule_audit",
    "categories_by_id_lists",
    "panel_completeness",
]

STREET_ROWS = [
    report("a"),
    report("b", "2016-07", "S1"),
    *[report(None, crime_type=ASB)] * 2,
]


def fail(*arguments, **options):
    raise OSError("the disk is full")


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_warehouse_matches_report_from_raw_tables(
    spark, messy, messy_warehouse, name
):
    result_df = JOBS[name](spark.newSession(), messy_warehouse)
    if name in find_spec_files():
        assert_matches_sql(result_df, messy, load_spec_sql(name))
    else:
        assert_rows(result_df, JOBS[name](spark.newSession(), messy))


def test_rerun_overwrites_tables_unless_constraint_fails(spark, town, tmp_path):
    folder = town(city_street=STREET_ROWS).feeds.folder
    store = TableStore(spark, tmp_path)
    build_warehouse(spark, folder, store.folder)
    counts = dict(
        collect_rows(
            build_warehouse(
                spark, folder, store.folder, ["city"], as_of=date(2016, 7, 1)
            ).drop("quarantined_rows")
        )
    )
    assert (counts["dim_crime"], counts["fact_crime"], counts["dim_date"]) == (4, 3, 54)
    published_tables = store.latest().tables
    invalid_source = town(
        city_street=STREET_ROWS,
        area_lookup=[("N1", "North Vale 001A"), ("N1", "South Vale 001A")],
    )
    with pytest.raises(
        ConstraintError, match="dim_geography: unique lsoa_code.*fact_crime: "
    ):
        load_warehouse(invalid_source, store)
    assert store.latest().tables == published_tables


@pytest.mark.parametrize("name", ["dim_borough", "label_dictionaries", "fact_crime"])
def test_rejects_overwriting_single_warehouse_table(
    spark, empty, messy_warehouse, name
):
    with pytest.raises(ValueError, match="holds a warehouse"):
        JOBS[name](spark, empty, messy_warehouse)


def test_stop_after_rejects_unknown_table(spark, empty):
    with pytest.raises(ValueError, match="stop_after"):
        build_warehouse(spark, empty, stop_after="facts")


def test_load_validates_input_schemas(spark, town, tmp_path):
    folder = town().feeds.folder
    pq.write_table(
        pa.table({"borough_id": ["7"], "borough_name": ["North Vale"]}),
        f"{folder}/boroughs.parquet",
    )
    error_pattern = "river_street is missing.*borough_id should be bigint but is string.*grid_id .* but is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        build_warehouse(spark, folder, str(tmp_path), ["city", "river"])


def test_restart_reuses_completed_tables_and_finishes_load(
    spark, town, tmp_path, monkeypatch
):
    source = town(city_street=STREET_ROWS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_load, "write_facts", fail)
        load_warehouse(source, TableStore(spark, tmp_path))
    draft_commit = TableStore(spark, tmp_path).latest()
    assert (
        not draft_commit.tables
        and "dim_crime" in draft_commit.draft
        and "fact_crime" not in draft_commit.draft
    )
    load_warehouse(source, TableStore(spark, tmp_path))
    store = TableStore(spark, tmp_path)
    assert not store.latest().draft
    assert all(
        store.latest().tables[name] == files
        for name, files in draft_commit.draft.items()
    )
    assert_rows(
        store.read("fact_crime").select("crime_id"),
        store.read("dim_crime").select("crime_id"),
    )


def test_restart_runs_full_reload_when_feeds_change(spark, town, tmp_path):
    folder = town(city_street=STREET_ROWS).feeds.folder
    with pytest.raises(LoadStopped):
        build_warehouse(spark, folder, str(tmp_path), stop_after="case_files")
    write_table(
        Path(folder, "city_street.parquet"), "city_street", [report("corrected")]
    )
    build_warehouse(spark, folder, str(tmp_path))
    assert_rows(
        TableStore(spark, tmp_path).read("fact_crime").select("crime_id"),
        [("corrected",)],
    )


def test_restart_detects_rewritten_file_with_same_size(spark, town, tmp_path):
    folder = town(river_outcome=[]).feeds.folder
    part_file = Path(folder, "river_street.parquet", "part.parquet")
    write_table(part_file, "river_street", [report("old")])
    with pytest.raises(LoadStopped):
        build_warehouse(
            spark, folder, str(tmp_path), ["river"], stop_after="case_files"
        )
    original_size = part_file.stat().st_size
    parent_stat = part_file.parent.stat()
    write_table(part_file, "river_street", [report("new")])
    os.utime(part_file.parent, ns=(parent_stat.st_atime_ns, parent_stat.st_mtime_ns))
    assert part_file.stat().st_size == original_size
    build_warehouse(spark, folder, str(tmp_path), ["river"])
    assert_rows(
        TableStore(spark, tmp_path).read("fact_crime").select("crime_id"), [("new",)]
    )


def test_append_force_is_idempotent_and_rejects_existing_ids(
    spark, town, tmp_path, monkeypatch
):
    source = town(
        metro_street=[report("held"), report("held unlocated", area=None)],
        river_street=[
            report("held"),
            report("held unlocated"),
            report("new", crime_type="Assault"),
            report("old", "2013-01"),
        ],
        river_outcome=[outcome("new")],
    )
    folder = source.feeds.folder
    store = TableStore(spark, tmp_path)
    append_force(store, folder, "metro")
    first_commit = store.latest()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(force_load, "check_tables", fail)
        append_force(store, folder, "river")
    assert store.latest() == first_commit
    for _ in range(2):
        append_force(store, folder, "river")
    assert store.latest().number == first_commit.number + 1
    assert set(first_commit.tables["fact_crime"].folders) < set(
        store.latest().tables["fact_crime"].folders
    )
    assert_rows(
        store.read("dim_crime").drop("source_id"),
        [
            ("held", "metro", 1, 0, 0, 201606),
            ("new", "river", 2, 0, 1, 201606),
            ("old", "river", 1, 0, 0, 201301),
        ],
    )
    assert_rows(
        store.read("rejected_incidents").select("crime_id"),
        [("held",), ("held unlocated",)],
    )
    assert_rows(
        store.read("quarantined_facts").select("crime_id", "reason"),
        [("old", "no_weather,no_population")],
    )
    assert_rows(
        store.read("dim_date")
        .filter("street_rows > 0")
        .select("date_key", "street_rows"),
        [(201606, 5), (201301, 1)],
    )


def test_dashboard_export_writes_readable_csv_and_registers_six_views(
    spark, messy, messy_warehouse, tmp_path
):
    dashboard_export(
        spark, messy_warehouse, str(tmp_path), base_month=201605, coefficient=2.0
    )
    counts_df = dashboard_export(
        spark, messy_warehouse, str(tmp_path), file_format="csv"
    )
    assert_matches_sql(counts_df, messy, load_spec_sql("dashboard_export"))
    store = TableStore(spark, tmp_path)
    for name in (
        "police_efficiency",
        "weather_trend",
        "rate_forecast",
        "count_change_forecast",
    ):
        assert_rows(
            read_export(spark, export_path(store.folder, name)),
            store.read(f"export_{name}"),
        )
        assert_rows(store.read(f"export_{name}"), sql_rows(messy, load_spec_sql(name)))
    with open(
        next(Path(*store.paths("export_police_efficiency")).glob("*.csv")),
        encoding="utf-8",
    ) as file:
        rows = list(csv.DictReader(file))
    assert "Çatal Mere" in {row["Borough"] for row in rows} and "Temp (C)" in rows[0]
    for view in ("weather_trend_long", "forecast_change_range"):
        assert_matches_sql(spark.table(view), messy, load_spec_sql(view))
    seasonal_sql = " UNION ALL ".join(
        f"TABLE seasonal_variation_{name}"
        for name in ("theft", "violent", "antisocial", "other")
    )
    for rows in (
        spark.sql(seasonal_sql),
        run_sql(spark.newSession(), store.folder, seasonal_sql),
    ):
        assert_matches_sql(rows, messy, load_spec_sql("seasonal_variation"))
