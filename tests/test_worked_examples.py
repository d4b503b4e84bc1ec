"""Tests that compare job output on small synthetic datasets with hand-calculated results.

North Vale has 2,500 residents in 2015 and 3,000 in 2016, and South Vale 1,000 in 2016. From June to July 2016,
temperature rises by 10%, rainfall drops by 20% and sunshine hours rise by 40%, giving a mean weather change of 0.1.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import pytest

from blotter.plans.catalog import JOBS
from blotter.sources.store import TableStore
from tests.made_up import ASB, DELIVERED, Tables, outcome, report
from tests.support import assert_rows

NORTH, SOUTH = "North Vale", "South Vale"

# The forecast coefficient multiplied by the mean weather change of 0.1.
RISE = 0.07530688


class Example(NamedTuple):
    """A job's input tables and expected rows, with an optional filter applied to its output before comparison."""

    tables: Tables
    rows: Sequence[tuple]
    where: str = "true"


def make_reports(
    count: int,
    month: str,
    area: str = "N1",
    crime_type: str = "Burglary",
    label: str | None = None,
) -> list:
    return [
        report(
            f"{month} {area} {crime_type} {label} {n}", month, area, crime_type, label
        )
        for n in range(count)
    ]


INVALID_TABLES = {
    "city_street": [
        *[report("twice")] * 2,
        report("shared"),
        *[report(None, crime_type=ASB)] * 2,
        report(None, None, crime_type=None),
        report("nowhere", area=None),
        report("untyped", crime_type=None),
        report("abroad", area="X9"),
        report("early", "2011-12"),
        report("dry", "2015-01", "S1"),
    ],
    "metro_street": [report("shared", area="S1"), report("border", area="B1")],
    "city_outcome": [
        *[outcome("twice")] * 2,
        outcome("twice", label="fined"),
        outcome("orphan"),
        outcome(None, None),
    ],
    "area_lookup": [("N1", "North Vale 001A"), ("S1", "South Vale 001A"), ("B1", None)],
}
AUDIT_EXAMPLES = {
    "feed_profile": Example(
        {
            "city_outcome": [
                outcome("a", label=" né  "),
                outcome("a", label=""),
                outcome(None, None, None),
            ]
        },
        [
            ("city_outcome", "outcome_type", 3, 1, 1 / 3, 3),
            ("metro_outcome", "outcome_type", 0, 0, None, None),
        ],
        "column_name = 'outcome_type'",
    ),
    "not_null_audit": Example(
        INVALID_TABLES,
        [
            (
                "city_street",
                None,
                None,
                "N1",
                None,
                DELIVERED,
                "crime_id,crime_month,crime_type",
            ),
            (
                "city_street",
                "nowhere",
                "2016-06",
                None,
                "Burglary",
                DELIVERED,
                "lsoa_code",
            ),
            ("city_street", "untyped", "2016-06", "N1", None, DELIVERED, "crime_type"),
            (
                "city_outcome",
                None,
                None,
                None,
                None,
                DELIVERED,
                "crime_id,outcome_month",
            ),
        ],
    ),
    "primary_key_audit": Example(
        INVALID_TABLES,
        [
            ("city_street", "twice", 2, 1),
            ("city_street", None, 3, 2),
            ("city_outcome", "twice", 3, 2),
            ("city_outcome", None, 1, 1),
            ("both_forces", "shared", 2, 2),
        ],
    ),
    "idless_combinations": Example(
        INVALID_TABLES, [("city", True, 2, 1, 2), ("city", False, 1, 1, 1)]
    ),
    "repeat_conflicts": Example(
        {
            "city_street": [
                report("a"),
                report("a", crime_type="BURGLARY "),
                report("b"),
                report("b", area=None),
            ],
            "metro_street": [report("b", "2016/06")],
        },
        [("", 1, 2, 2), ("force_name,lsoa_code", 1, 3, 3)],
    ),
    "delivery_completeness": Example(
        {
            "city_outcome": [
                *[outcome("a")] * 3,
                outcome("b", delivered=date(2017, 1, 31)),
                outcome("c", None),
            ]
        },
        [("city_outcome", 1, 3, 0.75), ("city_outcome", 6, 1, 1.0)],
    ),
    "join_row_balance": Example(
        INVALID_TABLES,
        [("city", 11, 3, 6, 2, 6, 15, 5, 2), ("metro", 2, 0, 2, 0, 0, 2, 0, 0)],
    ),
    "out_of_area_incidents": Example(
        INVALID_TABLES,
        [
            ("abroad", "city", 201606, "X9", None, "unknown_code"),
            ("border", "metro", 201606, "B1", None, "unknown_borough"),
        ],
    ),
    "reconcile_counts": Example(
        INVALID_TABLES,
        [
            ("city", "identified", 11, 10, 1),
            ("city", "deduplicated", 10, 9, 1),
            ("city", "located", 9, 8, 1),
            ("city", "typed", 8, 7, 1),
            ("city", "in_area", 7, 6, 1),
            ("city", "in_calendar", 6, 5, 1),
            ("city", "in_mart", 5, 4, 1),
            ("city", "outcomes", 5, 2, 3),
            ("metro", "identified", 2, 2, 0),
            ("metro", "deduplicated", 2, 1, 1),
            ("metro", "located", 1, 1, 0),
            ("metro", "typed", 1, 1, 0),
            ("metro", "in_area", 1, 0, 1),
            *(
                ("metro", stage, 0, 0, 0)
                for stage in ("in_calendar", "in_mart", "outcomes")
            ),
        ],
    ),
    "foreign_key_audit": Example(
        INVALID_TABLES,
        [
            ("crime_date", "201112", 1),
            ("lsoa_code", "X9", 1),
            ("lsoa_code", "B1", 1),
            ("weather_id", "201501100", 1),
            ("pop_id", "20158", 1),
            ("outcome_crime_id", "orphan", 1),
        ],
    ),
    "approx_heavy_keys": Example(
        {
            "city_outcome": [
                outcome(key)
                for key in (*map(str, range(398)), "just", "just", *[None] * 50)
            ]
        },
        [("city_outcome", "just", 2)],
    ),
}

# Thefts per 1,000 residents: North Vale has 1 in June and 2 in July; South Vale has 4 in June and 1 in July.
THEFT_TABLES = {
    "city_street": make_reports(3, "2016-06")
    + make_reports(6, "2016-07")
    + make_reports(4, "2016-06", "S1")
    + make_reports(1, "2016-07", "S1")
}

# THEFT_TABLES plus June 2015, which has 2 thefts per 1,000 residents in North Vale and an unparseable temperature.
YEAR_OVER_YEAR_TABLES = {
    "city_street": THEFT_TABLES["city_street"] + make_reports(5, "2015-06"),
    "weather_temp": [
        ("2015-06", 100, "n/a"),
        ("2016-06", 100, "20"),
        ("2016-07", 100, "22"),
    ],
    "weather_rain": [
        ("2015-06", 100, "20"),
        ("2016-06", 100, "50"),
        ("2016-07", 100, "40"),
    ],
    "weather_sun": [
        ("2015-06", 100, "0"),
        ("2016-06", 100, "150"),
        ("2016-07", 100, "210"),
    ],
}
MART_AND_FORECAST_EXAMPLES = {
    "seasonal_profile": Example(
        YEAR_OVER_YEAR_TABLES,
        [
            (6, 3, 7 / 3, 0.0, 0.0, 0.0, 20.0, 40.0, 100.0),
            (7, 2, 1.5, 0.0, 0.0, 0.0, 22.0, 40.0, 210.0),
        ],
    ),
    "borough_month_change": Example(
        YEAR_OVER_YEAR_TABLES,
        [
            (NORTH, 2015, 6, "Theft", 2.0, 0.0, None, None, 7 / 3),
            (NORTH, 2016, 6, "Theft", 1.0, 2.0, 12, -0.5, 7 / 3),
            (NORTH, 2016, 7, "Theft", 2.0, 1.0, 1, 1.0, 1.5),
            (SOUTH, 2016, 6, "Theft", 4.0, 0.0, None, None, 7 / 3),
            (SOUTH, 2016, 7, "Theft", 1.0, 4.0, 1, -0.75, 1.5),
        ],
        "category = 'Theft'",
    ),
    "incident_group_totals": Example(
        {
            "city_street": [
                report("a"),
                report("b", area="N2"),
                report("c", "2013-01"),
            ],
            "metro_street": [report(None, crime_type=ASB)] * 2,
        },
        [
            ("a", 7, 201606, "N1", "Theft", 4, 2, 3, 0.5),
            ("b", 7, 201606, "N2", "Theft", 4, 2, 1, 0.5),
            *[(None, 7, 201606, "N1", "Antisocial", 4, 2, 3, 0.5)] * 2,
            ("c", 7, 201301, "N1", "Theft", 1, 1, 1, 1.0),
        ],
    ),
    "weather_change": Example(
        {
            "city_street": make_reports(1, "2016-06")
            + make_reports(1, "2016-07")
            + make_reports(1, "2016-06", "S1"),
            "weather_temp": [("2016-06", 100, "-4"), ("2016-07", 100, "2")],
            "weather_rain": [("2016-06", 100, "0"), ("2016-07", 100, "40")],
        },
        [(NORTH, -1.5, None, 0.4)],
    ),
    "forecast_change_long": Example(
        THEFT_TABLES,
        [(NORTH, "theft_change", 3 * RISE), (SOUTH, "theft_change", 4 * RISE)]
        + [
            (borough, f"{category}_change", 0.0)
            for borough in (NORTH, SOUTH)
            for category in ("violent", "antisocial", "other")
        ],
    ),
    "forecast_inaccuracy": Example(
        {
            **THEFT_TABLES,
            "metro_street": [
                report(month + crime_type, month, "N1", crime_type)
                for month in ("2016-06", "2016-07")
                for crime_type in ("Assault", ASB)
            ],
        },
        # North Vale's forecast error is -46.234656% for theft (counted twice) and 7.530688% for its other two categories.
        [("original", 1, 1, -19.351984, 19.351984), ("equal", 0, 2, None, None)],
    ),
    "rolling_backtest": Example(
        YEAR_OVER_YEAR_TABLES,
        [(201607, "Theft", 2, 7 + 7 * RISE, 7, 3 + RISE / 2, 3.0)]
        + [
            (201607, category, 2, 0.0, 0, 0.0, 0.0)
            for category in ("Violent", "Antisocial", "Other")
        ],
    ),
    "coefficient_sweep": Example(
        YEAR_OVER_YEAR_TABLES,
        [
            ("Theft", 0, 0.0, 2, 0.0, 3.0, 3.0),
            ("Theft", 20, 1.0, 2, 0.35, 3.05, 9.425**0.5),
        ],
        "category = 'Theft' AND step_no IN (0, 20)",
    ),
    "fit_forecast_coefficient": Example(
        {
            "city_street": make_reports(2, "2015-06")
            + make_reports(5, "2015-07")
            + make_reports(4, "2016-06")
            + make_reports(6, "2016-07"),
            **dict.fromkeys(
                ("weather_temp", "weather_rain", "weather_sun"),
                [
                    ("2015-06", 100, "10"),
                    ("2015-07", 100, "15"),
                    ("2016-06", 100, "10"),
                    ("2016-07", 100, "11"),
                ],
            ),
        },
        [("Theft", 1, 1, 3.0, 0.8, 2 - 4 * RISE), ("Other", 1, 1, None, None, 0.0)],
        "category IN ('Theft', 'Other')",
    ),
}

# In 2015 only South Vale has a successful outcome. In 2016 both boroughs have a 50% success rate.
SUCCESS_RATE_TABLES = {
    "city_street": [
        *make_reports(1, "2015-06") + make_reports(1, "2015-06", "S1", label="Fined"),
        *make_reports(1, "2016-06", label="Cautioned")
        + make_reports(1, "2016-12", "N2", "Assault"),
        *make_reports(2, "2016-06", "S1", "BURGLARY", "Fined")
        + make_reports(2, "2016-07", "S1", label="Dropped"),
    ],
    "borough_budget": [
        *[(" NORTH VALE ", 2016, 3_000_000)] * 2,
        (SOUTH, 2016, 6_000_000),
        (NORTH, 2015, 5_000_000),
        (NORTH, 2015, 0),
        (SOUTH, 2015, 1),
        (SOUTH, 2015, 2),
        ("Elsewhere", 2016, 9),
    ],
}
CASE_TABLES = {
    "city_street": [
        *(
            report(crime_id, "2016-03", outcome="Dropped")
            for crime_id in ("same", "later", "latest", "before", "undated")
        ),
        report(None, "2016-03", crime_type=ASB),
    ],
    "city_outcome": [
        outcome("same", "2016-03"),
        outcome("later", "2016-05", "Cautioned"),
        outcome("latest", "2019-01"),
        outcome("before", "2016-01"),
        outcome("undated", None, None),
    ],
}
ANALYSIS_EXAMPLES = {
    "borough_league_table": Example(
        SUCCESS_RATE_TABLES,
        [
            (NORTH, 2015, 1, 0, 0.0, 2, None),
            (SOUTH, 2015, 1, 1, 1.0, 1, None),
            (NORTH, 2016, 2, 1, 0.5, 1, 1),
            (SOUTH, 2016, 4, 2, 0.5, 1, 0),
        ],
    ),
    "mix_adjusted_efficiency": Example(
        {
            "city_street": SUCCESS_RATE_TABLES["city_street"]
            + make_reports(1, "2014-01")
        },
        [
            (NORTH, 2014, 1, 0, 0.0, None),
            (NORTH, 2015, 1, 0, 0.5, 0.0),
            (SOUTH, 2015, 1, 1, 0.5, 2.0),
            (NORTH, 2016, 2, 1, 0.6, 5 / 3),
            (SOUTH, 2016, 4, 2, 2.4, 5 / 6),
        ],
    ),
    "budget_efficiency": Example(
        SUCCESS_RATE_TABLES,
        [
            (NORTH, 2015, 1, 0, 0, 5_000_000, 2000.0, None, 0.0, 1),
            (SOUTH, 2015, 1, 0, 1, None, None, None, None, None),
            (NORTH, 2016, 2, 1, 0, 3_000_000, 1000.0, 3e6, 1 / 3, 1),
            (SOUTH, 2016, 4, 0, 2, 6_000_000, 6000.0, 3e6, 1 / 3, 1),
        ],
    ),
    "season_cube": Example(
        SUCCESS_RATE_TABLES,
        [
            (None, None, None, None, 8, 3, 1 / 8, 3 / 8),
            (None, 2016, None, None, 6, 3, 1 / 6, 1 / 3),
            (None, 2015, None, None, 2, 2, 0.0, 0.5),
            (None, None, "win", None, 1, 1, 0.0, 0.0),
            (None, 2016, "win", None, 1, 1, 0.0, 0.0),
        ],
        "borough_name IS NULL AND category IS NULL AND season IS DISTINCT FROM 'sum'",
    ),
    "trailing_year_change": Example(
        {
            "city_street": make_reports(2, "2012-01")
            + make_reports(3, "2013-12")
            + make_reports(1, "2014-01")
        },
        [
            (NORTH, "Theft", 201212, 0, 2, None, None),
            (NORTH, "Theft", 201301, 0, 0, None, None),
            (NORTH, "Theft", 201312, 3, 3, 2, 0.5),
            (NORTH, "Theft", 201401, 1, 4, 0, None),
        ],
        "category = 'Theft' AND date_key NOT BETWEEN 201302 AND 201311",
    ),
    "weather_correlation": Example(
        {
            **YEAR_OVER_YEAR_TABLES,
            "weather_sun": [
                (month, 100, "9") for month in ("2015-06", "2016-06", "2016-07")
            ],
        },
        [
            (NORTH, "Theft", "temp", 2, 1.0),
            (NORTH, "Theft", "rainfall", 3, -2 / 7**0.5),
            (NORTH, "Theft", "sun_hours", 3, None),
        ],
        "category = 'Theft' AND borough_name = 'North Vale'",
    ),
    "area_hotspots": Example(
        {
            "city_street": make_reports(2, "2016-01", "N2")
            + make_reports(1, "2016-02")
            + make_reports(1, "2016-03", crime_type="Fraud")
        },
        [
            (NORTH, 2016, 1, "N1", 2, 0.5, "Other"),
            (NORTH, 2016, 2, "N2", 2, 0.5, "Theft"),
        ],
    ),
    "area_spikes": Example(
        {
            "city_street": [
                *make_reports(20, "2012-01")
                + make_reports(5, "2013-01")
                + make_reports(5, "2014-02"),
                *make_reports(21, "2012-12", "N2")
                + make_reports(5, "2013-01", "N2")
                + make_reports(4, "2016-01", "N2"),
            ]
        },
        [("N1", 201301, NORTH, 5, 20, 3.0), ("N1", 201402, NORTH, 5, 0, None)],
    ),
    "outcome_category_flow": Example(
        CASE_TABLES,
        [
            ("city", "Theft", "No Consequence", "Penalty Issued", 3, 0.6),
            ("city", "Theft", "No Consequence", "Warning", 1, 0.2),
            ("city", "Theft", "No Consequence", "No Consequence", 1, 0.2),
            ("city", "Antisocial", "No Consequence", "No Consequence", 1, 1.0),
        ],
    ),
    "time_to_outcome": Example(
        CASE_TABLES,
        [
            (NORTH, "Theft", 5, 1, 1, 3, 12.0, 2, 34),
            (NORTH, "Antisocial", 1, 1, 0, 0, None, None, None),
        ],
    ),
    "open_case_backlog": Example(
        CASE_TABLES,
        [
            (NORTH, 201602, 0, 0, 0),
            (NORTH, 201603, 5, 2, 3),
            (NORTH, 201605, 0, 1, 2),
            (NORTH, 201812, 0, 0, 2),
        ],
        "date_key IN (201602, 201603, 201605, 201812)",
    ),
}
EXAMPLES = AUDIT_EXAMPLES | MART_AND_FORECAST_EXAMPLES | ANALYSIS_EXAMPLES


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, town, name):
    tables, expected_rows, condition = EXAMPLES[name]
    assert_rows(
        JOBS[name](spark, town(**tables).feeds.folder).filter(condition), expected_rows
    )


def test_invalid_budget_rows_are_reported(spark, town, tmp_path):
    JOBS["budget_efficiency"](spark, town(**SUCCESS_RATE_TABLES), str(tmp_path))
    assert_rows(
        TableStore(spark, tmp_path).read("budget_problems").select("amount", "problem"),
        [(0, "unusable"), (1, "conflicting"), (2, "conflicting"), (9, "unmatched")],
    )
