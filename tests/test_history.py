"""Tests for incident version history, as-of queries and point-in-time forecasts."""

from datetime import date

from blotter.operators.versions import find_overlapping_versions
from blotter.plans.forecast.issues import issue_monthly_forecasts, score_forecasts
from blotter.plans.specs import load_spec_sql
from blotter.plans.staging.versions import incident_versions, timeline_as_of
from blotter.sources.schemas import DEFAULT_FORCES, feed_tables
from tests.made_up import make_dirty_tables, outcome, report, write_tables
from tests.support import assert_matches_sql, assert_rows

DAYS = [date(2016, 8, day) for day in range(1, 8)]


def test_incident_versions_track_changes_across_deliveries(spark, town):
    tables = town(
        metro_street=[
            report("a", delivered=DAYS[1]),
            report("a", outcome="None", delivered=DAYS[2]),
            report("a", "2016-05", area=None, delivered=DAYS[4]),
        ],
        metro_outcome=[
            outcome("a", delivered=DAYS[0]),
            outcome("a", "2016-08", "Dropped", DAYS[3]),
        ],
        city_street=[report("a", area="S1", delivered=DAYS[6])],
    )
    versions_df = incident_versions(spark, tables.feeds.folder)
    assert_rows(
        versions_df.select(
            "version_no", "force_name", "final_outcome", "known_from", "known_to"
        ),
        [
            (1, "metro", "Fined", DAYS[1], DAYS[3]),
            (2, "metro", "Dropped", DAYS[3], DAYS[4]),
            (3, "city", "None", DAYS[6], None),
        ],
    )


def test_timeline_as_of_matches_recompute_from_rows_delivered_by_that_date(
    spark, messy, tmp_path
):
    tables = make_dirty_tables()
    versions_dir = str(tmp_path / "versions")
    incident_versions(spark, messy, versions_dir)
    for as_of in (date(2011, 1, 1), tables["city_street"][0][-1], date(2030, 1, 1)):
        tables_as_of = {
            name: [row for row in tables[name] if row[-1] <= as_of]
            for name in feed_tables(DEFAULT_FORCES)
        }
        folder = write_tables(tmp_path / str(as_of), tables_as_of)
        assert_matches_sql(
            timeline_as_of(spark, versions_dir, as_of),
            folder,
            load_spec_sql("incident_timeline"),
        )


def test_finds_overlapping_versions(spark):
    intervals_by_id = {
        "open": [(0, None), (1, 2)],
        "long": [(0, 2), (1, 3)],
        "void": [(1, 1)],
    }
    intervals_by_id["sound"] = [(0, 1), (1, 2), (4, None)]
    rows = [
        (crime_id, DAYS[start], end and DAYS[end])
        for crime_id, intervals in intervals_by_id.items()
        for start, end in intervals
    ]
    versions_df = spark.createDataFrame(
        rows, "crime_id string, known_from date, known_to date"
    )
    assert_rows(
        find_overlapping_versions(versions_df).select("crime_id"),
        [("open",), ("long",), ("void",)],
    )


def test_forecast_needs_no_target_month_data_and_is_immutable(spark, town, tmp_path):
    july_reports = [report(crime_id, "2016-07") for crime_id in "abcd"] + [
        report("late", "2016-07", delivered=date(2016, 9, 1))
    ]
    # The mean relative change from July (22 degrees, 40 mm of rain, 210 sun hours) is 0.2.
    outlook_df = spark.createDataFrame(
        [(100, 201608, 22.0, 64.0, 210.0)],
        "grid_id long, date_key int, temp double, rainfall double, sun_hours double",
    )
    options = {
        "output_dir": str(tmp_path),
        "target_months": [201608],
        "outlook": outlook_df,
    }
    issued_df = issue_monthly_forecasts(
        spark, town(city_street=july_reports).feeds.folder, coefficient=0.5, **options
    )
    assert_rows(
        issued_df.filter("base_count > 0"), [(7, 201608, "Theft", 4, 0.2, 4.4, 0, None)]
    )

    updated_folder = town(
        city_street=[
            report("e", "2016-07"),
            report("f", "2016-08"),
            report("g", "2016-08"),
        ]
    ).feeds.folder
    rerun_df = issue_monthly_forecasts(spark, updated_folder, coefficient=2, **options)
    assert rerun_df.count() == issued_df.count() == 8
    assert_rows(
        rerun_df.filter("base_count > 0"), [(7, 201608, "Theft", 4, 0.2, 4.4, 2, 120.0)]
    )
    assert_rows(score_forecasts(spark, updated_folder, str(tmp_path)), rerun_df)
