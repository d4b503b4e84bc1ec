"""Tests for incident, outcome and timeline cleaning, with hand-computed expected results."""

from blotter.operators import incidents as incident_operators
from blotter.operators.incidents import (
    INCIDENT_COLUMNS,
    TIMELINE_COLUMNS,
    join_outcomes,
    case_files,
    explode_incidents,
    get_located_incidents,
)
from blotter.operators.outcomes import get_final_outcomes, build_outcome_spells
from blotter.plans.quality.fanout import incident_lookup, join_fanout_audit
from blotter.plans.staging.cleaning import (
    clean_incidents,
    incident_timeline,
    weather_series,
)
from blotter.sources.feeds import Feeds
from blotter.sources.store import TableStore
from tests.made_up import ASB, outcome, report
from tests.support import assert_rows, collect_rows


def test_deduplication_keeps_first_report_per_id_in_sort_order(town):
    source = town(
        city_street=[report("force", "2016-12")],
        metro_street=[
            report("force", "2012-01"),
            *(report("month", month) for month in ("unknown", "2016-02", "2016/01")),
            *(report("area", area=area) for area in (None, "S1", "N2")),
            *(
                report("type", crime_type=label)
                for label in (None, "Burglary", "assault", "Assault ")
            ),
            report("folded first", crime_type="BURGLARY", outcome="Fined"),
            report("folded first", crime_type="burglary", outcome="cautioned"),
        ],
    )
    assert_rows(
        source.incidents.select(*INCIDENT_COLUMNS[1:]),
        [
            ("force", "city", 201612, "N1", "Burglary", None),
            ("month", "metro", 201601, "N1", "Burglary", None),
            ("area", "metro", 201606, "N2", "Burglary", None),
            ("type", "metro", 201606, "N1", "Assault ", None),
            ("folded first", "metro", 201606, "N1", "burglary", "cautioned"),
        ],
    )


def test_cleaning_reports_dropped_row_counts_per_rule(spark, town, tmp_path):
    street_rows = [
        *[report(None, crime_type=ASB)] * 2,
        report(None, crime_type=ASB, area=None),
        report(None),
        *[report("repeated")] * 3,
        report("unlocated first", "2016-01", area=None),
        report("unlocated first", "2016-02"),
    ]
    cleaned_rows = clean_incidents(
        spark, town(city_street=street_rows).feeds.folder, str(tmp_path)
    ).collect()
    assert sorted(row.source_id or "" for row in cleaned_rows) == ["", "", "repeated"]
    assert len({row.crime_id for row in cleaned_rows}) == 3 and all(
        len(row.crime_id) <= 64 for row in cleaned_rows
    )
    metrics = TableStore(spark, tmp_path).latest().notes["clean_incidents"]
    assert metrics == {
        "delivered": 9,
        "without_id": 1,
        "repeated_id": 3,
        "without_area": 2,
        "kept": 3,
    }


def test_ids_are_independent_of_row_order_and_block_size(spark, messy, monkeypatch):
    street_df = Feeds(spark, messy).street()
    expected = collect_rows(
        explode_incidents(get_located_incidents(case_files(street_df))).select(
            *INCIDENT_COLUMNS
        )
    )
    monkeypatch.setattr(incident_operators, "COPIES_PER_BLOCK", 7)
    assert_rows(
        explode_incidents(
            get_located_incidents(case_files(street_df.repartition(5)))
        ).select(*INCIDENT_COLUMNS),
        expected,
    )
    assert len({row[0] for row in expected}) == len(expected)


def test_latest_outcome_is_final(town):
    rows = [
        *[outcome("latest", "2016-06", "x")] * 2,
        outcome("latest", "2016-08", "y"),
        outcome("latest", "unknown", "a"),
        *(outcome("tied", label=label) for label in (None, "B", "a", "A ")),
        outcome("undated", None, None),
        outcome(None),
    ]
    assert_rows(
        get_final_outcomes(town(city_outcome=rows).feeds.outcomes()).drop("force_name"),
        [
            ("latest", 201608, "y", 4),
            ("tied", 201607, "A ", 4),
            ("undated", None, None, 1),
        ],
    )


def test_incident_joins_only_outcomes_from_same_force(town):
    source = town(
        city_street=[report("own", "2015-11"), report("foreign", outcome="Dropped")],
        city_outcome=[outcome("own", "2016-02"), outcome("orphan")],
        metro_outcome=[outcome("own", "2016-09", "Jailed"), outcome("foreign")],
    )
    assert_rows(
        source.timeline.select(
            "crime_id",
            "outcome_date",
            "months_between",
            "first_outcome",
            "final_outcome",
        ),
        [
            ("own", 201602, 3, "None", "Fined"),
            ("foreign", None, None, "Dropped", "None"),
        ],
    )


def test_joining_cleaned_tables_matches_incident_timeline(spark, messy):
    feeds = Feeds(spark, messy)
    joined_df = join_outcomes(
        explode_incidents(get_located_incidents(case_files(feeds.street()))),
        get_final_outcomes(feeds.outcomes()),
    )
    assert_rows(joined_df.select(*TIMELINE_COLUMNS), incident_timeline(spark, messy))


def test_validity_interval_ends_when_outcome_changes(town):
    events = [
        ("2016-01", "Open"),
        ("2016-04", "OPEN "),
        ("2016-05", "Open"),
        ("2016-05", "Fined"),
        ("2016-09", "Open"),
    ]
    intervals_df = build_outcome_spells(
        town(city_outcome=[outcome("a", *event) for event in events]).feeds.outcomes()
    )
    assert_rows(
        intervals_df.select("spell_no", "outcome", "valid_from", "valid_to"),
        [
            (1, "open", 201601, 201605),
            (2, "fined", 201605, 201609),
            (3, "open", 201609, None),
        ],
    )


def test_invalid_weather_rows_are_quarantined(spark, town, tmp_path):
    source = town(
        weather_temp=[
            ("June", 100, "1"),
            ("2016-06", None, "1"),
            ("2016-06", 100, "12,5"),
            ("2016-06", 100, "2"),
        ]
    )
    weather_series(spark, source.feeds.folder, str(tmp_path))
    assert_rows(
        TableStore(spark, tmp_path)
        .read("quarantined_readings")
        .select("period_text", "reading", "reason"),
        [
            ("June", "1", "unreadable_month"),
            ("2016-06", "1", "missing_grid"),
            ("2016-06", "12,5", "unreadable_reading"),
        ],
    )


def test_id_causing_join_fanout_is_detected_and_can_be_looked_up(spark, town):
    street_rows = [report("a"), report("b"), report(None), report(None)]
    folder = town(city_street=street_rows, city_outcome=[outcome("a")] * 3).feeds.folder
    assert_rows(
        join_fanout_audit(spark, folder).select("crime_id", "joined_count"),
        [("a", 3), (None, 0)],
    )
    assert_rows(
        incident_lookup(spark, folder, "b").select("crime_id", "feed"),
        [("b", "street")],
    )
    assert incident_lookup(spark, folder).count() == 4
