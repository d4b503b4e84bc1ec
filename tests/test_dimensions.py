"""Tests for dimensions, label dictionaries and constraints, with hand-computed expected results."""

from datetime import date

import pytest

from blotter.operators.calendar import Calendar
from blotter.operators.constraints import Constraints, ForeignKey, find_violations
from blotter.operators.dictionaries import (
    build_dictionaries,
    encode_labels,
    extend_dictionaries,
)
from blotter.plans.warehouse.dimensions import dim_borough, dim_population, dim_weather
from blotter.plans.warehouse.tables import CONSTRAINTS, ConstraintError
from blotter.sources.store import TableStore
from tests.support import assert_rows

LABELS_SCHEMA = "crime_type string, first_outcome string, final_outcome string"


@pytest.mark.parametrize(
    ("as_of", "months"),
    [
        (date(2018, 12, 15), 84),
        (date(2012, 3, 1), 2),
        (date(2012, 3, 2), 3),
        (date(2012, 1, 1), 1),
        (date(1999, 1, 1), 1),
    ],
)
def test_calendar_ends_before_as_of_date_but_always_includes_start_month(
    spark, as_of, months
):
    calendar = Calendar(date(2012, 1, 1), as_of)
    date_keys = [row.date_key for row in calendar.dimension(spark).collect()]
    assert (len(date_keys), date_keys[0], date_keys[-1]) == (
        months,
        201201,
        calendar.last,
    )


def test_area_matches_borough_by_name_without_suffix(town):
    area_names = [
        "North Vale 001A",
        "NORTH VALE  001A",
        "North Vale 001A 001A",
        " North Vale 001A",
        "North Vale",
        "Else 002B",
    ]
    source = town(
        boroughs=[(9, "north vale ", 100), (7, "North Vale", 100)],
        area_lookup=[(str(i), name) for i, name in enumerate([*area_names, None])],
    )
    assert_rows(source.geography, [("0", 7), ("1", 7), ("2", 7)])


def test_conflicting_populations_are_reported_instead_of_loaded(spark, town, tmp_path):
    source = town(
        borough_pop=[
            (" North Vale ", 1000, None, 0, 5, 8),
            ("NORTH VALE", 1000, None, -1, 6, None),
        ]
    )
    assert_rows(
        dim_population(spark, source.feeds.folder, str(tmp_path)),
        [(20127, 2012, 7, 1000), (20167, 2016, 7, 8)],
    )
    assert_rows(
        TableStore(spark, tmp_path).read("population_conflicts"), [(2015, 7, 5, 6)]
    )


def test_weather_requires_all_three_feeds_and_reports_conflicts(spark, town, tmp_path):
    source = town(
        weather_temp=[
            ("2016-06", 100, "20"),
            ("2016-06", 100, "21"),
            ("2016-07", 100, "22"),
        ],
        weather_sun=[("2016-06", 100, "150"), ("2016-06", 100, "1.5e2")],
    )
    assert_rows(
        dim_weather(spark, source.feeds.folder, str(tmp_path)),
        [(201606100, 201606, 100, None, 50.0, 150.0)],
    )
    assert_rows(
        TableStore(spark, tmp_path).read("weather_conflicts"),
        [("temp", 201606, 100, 20.0, 21.0)],
    )


def test_dictionary_ids_follow_normalized_label_order_and_are_stable(spark):
    initial_df = spark.createDataFrame(
        [(None, label, "None") for label in ("B", "a", "A ", "NONE", None)],
        LABELS_SCHEMA,
    )
    incoming_df = spark.createDataFrame(
        [(None, label, "None") for label in ("A", "0", "c")], LABELS_SCHEMA
    )
    dictionaries_df = build_dictionaries(initial_df)
    extended_df = extend_dictionaries(
        extend_dictionaries(dictionaries_df, incoming_df), incoming_df
    )
    expected = [(0, "None"), (1, "A "), (2, "B")]
    assert_rows(
        dictionaries_df.filter("label_kind = 'first_outcome'").drop("label_kind"),
        expected,
    )
    assert_rows(
        extended_df.filter("label_kind = 'first_outcome'").drop("label_kind"),
        [*expected, (3, "0"), (4, "c")],
    )


def test_encoding_drops_unknown_crime_types_and_maps_unknown_outcomes_to_zero(spark):
    dictionaries_df = build_dictionaries(
        spark.createDataFrame([("Theft", "Fined", "Fined")], LABELS_SCHEMA)
    )
    timeline_df = spark.createDataFrame(
        [("THEFT ", "fined", "Jailed"), ("Fraud", "Fined", "Fined"), (None, "", "")],
        LABELS_SCHEMA,
    )
    assert_rows(
        encode_labels(timeline_df, dictionaries_df).drop(*timeline_df.columns),
        [(1, 1, 0)],
    )


def test_audit_finds_all_constraint_violations(spark):
    tables = {
        "parent": spark.createDataFrame([(1,), (1,), (2,)], "id int"),
        "child": spark.createDataFrame(
            [("a", 1, 1), ("a", 2, None), ("b", 1, 3), ("b", 1, 3), (None, 1, 2)],
            "x string, y int, id int",
        ),
    }
    violations_df = find_violations(
        tables,
        {"child": Constraints(["x", "y"], ["id"], [ForeignKey("id", "parent", "id")])},
    )
    assert_rows(
        violations_df,
        [
            ("child: unique x, y", "b, 1", 2),
            ("child: x not null", "null", 1),
            ("child: id not null", "null", 1),
            ("child: id in parent", "3", 2),
        ],
    )


def test_warehouse_declares_ten_primary_and_eleven_foreign_keys():
    assert (
        len(CONSTRAINTS),
        sum(len(constraints.foreign_keys) for constraints in CONSTRAINTS.values()),
    ) == (10, 11)


def test_dimension_violating_key_constraints_is_not_published(spark, town, tmp_path):
    source = town(boroughs=[(1, "One", 100), (1, "Two", None)])
    with pytest.raises(ConstraintError, match="grid_id not null.*unique borough_id"):
        dim_borough(spark, source.feeds.folder, str(tmp_path))
    assert "dim_borough" not in TableStore(spark, tmp_path)
