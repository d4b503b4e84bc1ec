"""Tests for warehouse maintenance after the initial load: new deliveries, calendar extension and re-exports."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.cli import build_parser
from blotter.plans.catalog import JOBS
from blotter.plans.marts.dashboard import republish_dashboard
from blotter.plans.marts.panels import police_efficiency
from blotter.plans.quality.losses import out_of_calendar_incidents
from blotter.plans.warehouse.advance import advance_calendar
from blotter.plans.warehouse.full_load import LoadStopped, build_warehouse
from blotter.sources.schemas import WEATHER_TABLES, SchemaError
from blotter.sources.store import TableStore
from blotter.streaming.runner import follow_inbox
from tests.made_up import outcome, report, rewrite_table, write_table
from tests.support import assert_rows


def write_2019_tables(town) -> str:
    """Write raw tables with 2019 incidents and weather but no 2019 population, and return their folder."""
    weather = dict.fromkeys(
        WEATHER_TABLES.values(), [("2016-06", 100, "9"), ("2019-06", 100, "9")]
    )
    month_by_crime_id = {
        "old": "2011-12",
        "known": "2016-06",
        "new": "2019-06",
        "dry": "2019-07",
        "undated": None,
    }
    return town(
        city_street=[report(*incident) for incident in month_by_crime_id.items()],
        **weather
    ).feeds.folder


def add_2019_population(folder: str) -> None:
    rewrite_table(
        folder,
        "borough_pop",
        lambda table: table.append_column("pop_2019", pa.array([4000, 1], pa.int32())),
    )


def test_as_of_parameter_includes_later_years_in_report(spark, town, caplog):
    folder = write_2019_tables(town)
    add_2019_population(folder)
    assert_rows(police_efficiency(spark, folder).select("year"), [(2016,)])
    assert "3 street rows lie outside the calendar of 201201 to 201812" in caplog.text
    excluded_rows = [
        ("city", 201112, "before", 1),
        ("city", 201906, "after", 1),
        ("city", 201907, "after", 1),
    ]
    assert_rows(out_of_calendar_incidents(spark, folder), excluded_rows)
    args = build_parser().parse_args(
        ["police_efficiency", folder, "--as-of", "2020-01-01", "--forces", "city"]
    )
    mart_df = police_efficiency(spark, folder, as_of=args.as_of, forces=args.forces)
    assert_rows(mart_df.select("year", "crime_rate"), [(2016, 1 / 3), (2019, 0.25)])


def test_advance_calendar_loads_pending_incidents_without_rereading_feeds(
    spark, town, tmp_path
):
    folder = write_2019_tables(town)
    store = TableStore(spark, tmp_path)
    build_warehouse(spark, folder, store.folder)
    assert store.latest().notes["waiting_incidents"] == {
        "before_calendar": 1,
        "after_calendar": 2,
    }
    write_table(Path(folder, "city_street.parquet"), "city_street", [])

    def advance(as_of=None):
        summary_df = advance_calendar(spark, store.folder, as_of).filter(
            "date_key IN (201112, 201906, 201907)"
        )
        return {month: tuple(metrics) for month, *metrics in summary_df.collect()}

    out_of_calendar = (False, 0, 0, 1, 0, 0)
    assert advance(date(2019, 7, 1)) == {
        201112: out_of_calendar,
        201906: (True, 0, 0, 0, 1, 0),
        201907: out_of_calendar,
    }
    add_2019_population(folder)
    assert advance() == {
        201112: out_of_calendar,
        201906: (True, 1, 1, 0, 0, 0),
        201907: (True, 0, 0, 0, 0, 1),
    }
    assert advance(date(2013, 1, 1))[201906] == (True, 1, 0, 0, 0, 0)
    assert_rows(
        police_efficiency(spark, store.folder).select("year"), [(2016,), (2019,)]
    )
    assert_rows(
        store.read("dim_date").filter("street_rows = 1").select("date_key"),
        [(201606,), (201906,), (201907,)],
    )
    with pytest.raises(ValueError, match="its own forces and calendar"):
        police_efficiency(spark, store.folder, as_of=date(2030, 1, 1))


@pytest.mark.parametrize(
    "name", ["clean_incidents", "police_efficiency", "feed_profile", "delivery_merge"]
)
def test_renamed_column_raises_schema_error_in_batch_jobs(spark, town, name):
    folder = town(metro_street=[report("a")]).feeds.folder
    rewrite_table(
        folder,
        "metro_street",
        lambda table: table.rename_columns({"lsoa_code": "area"}),
    )
    with pytest.raises(
        SchemaError, match="metro_street.lsoa_code should be string but is missing"
    ):
        JOBS[name](spark, folder)


def test_missing_column_raises_schema_error_on_stream_start(spark, empty, tmp_path):
    landing_dir = tmp_path / "inbox" / "city_street"
    write_table(landing_dir / "june.parquet", "city_street", [report("a")])
    rewrite_table(landing_dir, "june", lambda table: table.drop_columns("lsoa_code"))
    with pytest.raises(SchemaError, match="lsoa_code"):
        follow_inbox(
            spark,
            empty,
            str(landing_dir.parent),
            str(tmp_path / "tables"),
            "live_facts",
        )


def test_external_reader_sees_latest_complete_export_at_stable_path(
    spark, town, tmp_path
):
    june_dir, july_dir = (
        town(city_street=[report("a", month)]).feeds.folder
        for month in ("2016-06", "2016-07")
    )

    def read_exported_months():
        return pq.read_table(tmp_path / "exports" / "police_efficiency")[
            "Month"
        ].to_pylist()

    republish_dashboard(spark, june_dir, str(tmp_path))
    with pytest.raises(LoadStopped):
        republish_dashboard(
            spark, july_dir, str(tmp_path), stop_after="police_efficiency"
        )
    assert read_exported_months() == [6]
    metrics_df = republish_dashboard(spark, july_dir, str(tmp_path)).filter(
        "header = 'Temp (C)'"
    )
    assert read_exported_months() == [7]
    assert_rows(
        metrics_df, [("police_efficiency", "North Vale", 201607, "Temp (C)", 22.0)]
    )


def test_republish_does_not_overwrite_unmanaged_directory(spark, empty, tmp_path):
    (tmp_path / "exports").mkdir()
    with pytest.raises(FileExistsError, match="other than an edition"):
        republish_dashboard(spark, empty, str(tmp_path))
