"""Tests for the marts, seasonality and forecast against hand-computed results."""

from itertools import product

import pytest
from pytest import approx

from blotter.operators.forecast import (
    backtest,
    build_backtest_cases,
    select_count_changes,
    build_month_pairs,
    with_forecast,
)
from blotter.operators.seasonality import (
    FIXED_BASELINES,
    compute_changes_with_baselines,
    compute_cyclic_changes,
)
from blotter.plans.marts.panels import police_efficiency
from blotter.plans.marts.seasons import seasonal_variation_fixed_base
from blotter.sources.scratch import snapshot
from blotter.sources.store import TableStore
from tests.made_up import ASB, outcome, report
from tests.support import assert_rows

PROFILE_SCHEMA = (
    "month int, theft_rate double, violent_rate double, antisocial_rate double, other_rate double, "
    "temp double, rainfall double, sun_hours double"
)


def make_reports(month, theft, violent, antisocial, other):
    counts = {"Burglary": theft, "Assault": violent, ASB: antisocial, "Fraud": other}
    return [
        report(f"{month} {label} {n}", month, crime_type=label)
        for label, count in counts.items()
        for n in range(count)
    ]


def theft_changes(changes_df):
    return {
        row.month: row.rate_diff
        for row in changes_df.filter("category = 'Theft'").collect()
    }


def test_first_outcome_takes_precedence_unless_no_consequence(spark, town, tmp_path):
    outcome_pairs = list(product(["Dropped", "Fined", "Cautioned"], repeat=2))
    source = town(
        city_street=[
            report(first + final, outcome=first) for first, final in outcome_pairs
        ],
        city_outcome=[
            outcome(first + final, label=final) for first, final in outcome_pairs
        ],
    )
    mart_df = police_efficiency(spark, source.feeds.folder, str(tmp_path))
    assert_rows(
        mart_df, [("North Vale", 2016, 6, 4 / 9, 4 / 9, 3.0, 20.0, 50.0, 150.0)]
    )
    metrics = TableStore(spark, tmp_path).latest().notes["police_efficiency"]
    assert metrics == {"rows": 1, "boroughs": 2, "months": 1, "missing_rows": 1}


def test_cyclic_changes_wrap_from_december_to_january(spark):
    profile_df = spark.createDataFrame(
        [(month, *[float(month)] * 7) for month in range(1, 13)], PROFILE_SCHEMA
    )
    changes = theft_changes(compute_cyclic_changes(profile_df))
    assert (changes[1], changes[2]) == approx((-11 / 12, 1.0))
    assert theft_changes(compute_cyclic_changes(profile_df.filter("month = 5"))) == {
        5: 0.0
    }


def test_baseline_replaces_missing_or_zero_month_but_not_null(spark):
    profile_df = spark.createDataFrame(
        [
            (month, *[mean] * 7)
            for month, mean in [(2, 0.0), (5, 3.0), (6, None), (7, 1.0)]
        ],
        PROFILE_SCHEMA,
    )
    changes_df = compute_changes_with_baselines(
        profile_df, {**FIXED_BASELINES, "Theft": 2.0}
    )
    assert theft_changes(changes_df) == {2: -1.0, 5: 0.5, 6: None, 7: None}


def test_rejects_unknown_baseline_key(spark, empty):
    with pytest.raises(ValueError, match="theft"):
        seasonal_variation_fixed_base(spark, empty, {"theft": 1.0})


def test_forecast_and_backtest_match_expected_values(town):
    source = town(
        city_street=make_reports("2016-06", 100, 50, 40, 10)
        + make_reports("2016-07", 110, 50, 50, 8)
    )
    panel_df = snapshot(source.category_panel())
    forecast_df = with_forecast(build_month_pairs(panel_df, 201606, 201607))
    assert forecast_df.first().factor == approx(1.07530688)
    assert select_count_changes(forecast_df).first()[1:] == approx(
        (7.530688, 3.765344, 3.0122752, 0.7530688)
    )
    errors = (-2.244829, 7.530688, -13.975450, 34.413360)
    assert backtest(forecast_df).first()[5:] == approx(
        (*errors, -2.733605, 6.430942), abs=1e-6
    )
    assert backtest(forecast_df, {"Other": 3, "Theft": 0}).first().inaccuracy == approx(
        errors[3]
    )
    assert with_forecast(
        build_month_pairs(panel_df, 201606, 201607), coefficient=2.0
    ).first().factor == approx(1.2)
    assert select_count_changes(
        with_forecast(build_month_pairs(panel_df, 201607, 201607))
    ).first()[1:] == (0, 0, 0, 0)
    with pytest.raises(ValueError, match="weights"):
        backtest(forecast_df, {"Arson": 1})


def test_empty_category_nulls_only_dependent_metrics(town):
    panel_df = town(
        city_street=make_reports("2016-06", 1, 1, 1, 0)
        + make_reports("2016-07", 1, 1, 1, 1)
    ).category_panel()
    result = backtest(
        with_forecast(build_month_pairs(panel_df, 201606, 201607))
    ).first()
    assert (result.other_forecast, result.inaccuracy_equal, result.inaccuracy) == (
        None,
        None,
        approx(7.530688),
    )


def test_forecast_is_null_when_base_month_rainfall_is_zero(town):
    source = town(
        city_street=make_reports("2016-06", 1, 0, 0, 0)
        + make_reports("2016-07", 1, 0, 0, 0),
        weather_rain=[("2016-06", 100, "0"), ("2016-07", 100, "40")],
    )
    panel_df = snapshot(source.category_panel())
    assert_rows(
        select_count_changes(
            with_forecast(build_month_pairs(panel_df, 201606, 201607))
        ),
        [("North Vale", None, None, None, None)],
    )
    assert build_backtest_cases(panel_df).isEmpty()
