"""Tests for the models against brute-force reference solutions and held-out months."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, expr, lit, sqrt
from pytest import approx

from blotter.operators.categories import CRIME_CATEGORIES
from blotter.plans.models import area_clusters, outcome_chains, seasonal_factors
from blotter.plans.models.area_clusters import (
    SHARE_COLUMNS,
    area_crime_clusters,
    cluster_areas,
)
from blotter.plans.models.convergence import NotConverged
from blotter.plans.models.count_forecast import (
    COUNT_MODEL,
    forecast_counts,
    learned_count_forecast,
)
from blotter.plans.models.outcome_chains import (
    compute_absorption_probabilities,
    outcome_chain_endings,
)
from blotter.plans.models.penalties import penalty_propensity, train_penalty_model
from blotter.plans.models.seasonal_factors import fit_factors, seasonal_factor_fit
from blotter.plans.models.weather_effects import regress_rates, weather_rate_regression
from blotter.plans.specs import load_spec_sql
from blotter.sources.schemas import warehouse_inputs
from blotter.sources.store import TableStore
from tests.made_up import make_dirty_tables, report, rewrite_table, write_tables
from tests.support import assert_rows, connect

MEASURES = ["temp", "rainfall", "sun_hours"]


def run_reference_query(folder, name) -> pd.DataFrame:
    return connect(folder).execute(load_spec_sql(name)).df()


def regression_equals_least_squares_with_borough_dummies(spark, folder):
    rates_pdf = run_reference_query(folder, "category_rates").dropna(subset=MEASURES)
    expected = []
    for category in CRIME_CATEGORIES:
        category_pdf = rates_pdf[rates_pdf.category == category]
        design_matrix = np.hstack(
            [category_pdf[MEASURES], pd.get_dummies(category_pdf.borough_name)]
        ).astype(float)
        if (
            category_pdf.empty
            or np.linalg.matrix_rank(design_matrix) < design_matrix.shape[1]
        ):
            expected.append((category, len(category_pdf), None, None, None, None))
            continue
        coefficients = np.linalg.lstsq(design_matrix, category_pdf.rate, rcond=None)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - category_pdf.rate) ** 2))
        expected.append((category, len(category_pdf), *coefficients[:3], rmse))
    assert_rows(weather_rate_regression(spark, folder), expected)


def seasonal_fit_equals_proportional_scaling(spark, folder):
    pdf = run_reference_query(folder, "efficiency_counts")
    fitted = pdf.population.astype(float)
    for _ in range(300):
        for margin in (pdf.borough_name, pdf.year, pdf.month):
            fitted *= pdf.facts.groupby(margin).transform("sum") / fitted.groupby(
                margin
            ).transform("sum")
    expected_pdf = pdf[["borough_name", "year", "month", "facts"]].assign(
        fitted=fitted, excess=pdf.facts / fitted
    )
    assert_rows(
        seasonal_factor_fit(spark, folder), expected_pdf.itertuples(index=False)
    )


def chain_endings_solve_the_linear_system(spark, folder):
    history_pdf = run_reference_query(folder, "outcome_history").sort_values("spell_no")
    history_pdf["following"] = history_pdf.groupby(
        ["force_name", "crime_id"]
    ).outcome.shift(-1)
    rules_pdf = (
        run_reference_query(folder, "ruled_labels")
        .query("label_kind == 'final_outcome'")
        .dropna()
    )
    category_ids = {**dict(zip(rules_pdf.label_key, rules_pdf.ruled_id)), "none": 1}
    counts = history_pdf.outcome.value_counts().to_dict()
    labels = list(counts)
    transition_matrix = np.zeros((len(labels), len(labels)))
    absorption_matrix = np.zeros((len(labels), 3))
    for label, next_label in zip(history_pdf.outcome, history_pdf.following):
        if pd.isna(next_label):
            absorption_matrix[
                labels.index(label), int(category_ids.get(label, 2)) - 1
            ] += (1 / counts[label])
        else:
            transition_matrix[labels.index(label), labels.index(next_label)] += (
                1 / counts[label]
            )
    probs = np.linalg.solve(np.eye(len(labels)) - transition_matrix, absorption_matrix)
    assert_rows(
        outcome_chain_endings(spark, folder),
        [(label, counts[label], *row) for label, row in zip(labels, probs)],
    )


def count_forecast_beats_the_month_before(spark, folder):
    facts_pdf = run_reference_query(folder, "categorised_facts")
    counts = (
        facts_pdf.groupby(["borough_name", "category", "crime_date"]).size().to_dict()
    )
    months = [201512, *range(201601, 201613)]
    expected = [
        (
            borough,
            category,
            month,
            counts.get((borough, category, month), 0),
            counts.get((borough, category, previous_month), 0),
        )
        for borough in set(facts_pdf.borough_name[facts_pdf.crime_date < 201601])
        for category in CRIME_CATEGORIES
        for previous_month, month in zip(months, months[1:])
    ]
    rows = learned_count_forecast(spark, folder).collect()
    assert_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.predicted < float("inf") for row in rows)
    if (facts_pdf.crime_date < 201601).sum() >= 1000:
        model_sse = sum((row.predicted - row.actual) ** 2 for row in rows)
        assert model_sse <= 0.9 * sum((row.previous - row.actual) ** 2 for row in rows)


def penalty_model_is_no_worse_than_type_shares(spark, folder):
    cases_pdf = run_reference_query(folder, "decided_facts").dropna(subset="source_id")
    cases_pdf["penalised"] = cases_pdf.deciding_category == "Penalty Issued"
    train_pdf = cases_pdf[cases_pdf.crime_date < 201601]
    test_pdf = cases_pdf[cases_pdf.crime_date >= 201601]
    rows = penalty_propensity(spark, folder).collect()
    assert_rows(
        [row[:4] for row in rows],
        test_pdf[["source_id", "crime_date", "borough_name", "penalised"]].itertuples(
            index=False
        ),
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if min(len(train_pdf), len(test_pdf)) >= 1000:
        baseline = test_pdf.type_key.map(
            train_pdf.groupby("type_key").penalised.mean()
        ).fillna(train_pdf.penalised.mean())
        brier_score = np.mean([(row.probability - row.penalised) ** 2 for row in rows])
        assert brier_score <= 1.02 * np.mean((baseline - test_pdf.penalised) ** 2)


def clusters_are_tight_and_stable(spark, folder):
    facts_pdf = run_reference_query(folder, "categorised_facts")
    pdf = pd.DataFrame(
        area_crime_clusters(spark, folder).collect(),
        columns=["lsoa_code", "facts", *SHARE_COLUMNS, "cluster_id"],
    )
    expected = [
        (
            code,
            len(area_pdf),
            *((area_pdf.category == category).mean() for category in CRIME_CATEGORIES),
        )
        for code, area_pdf in facts_pdf.groupby("lsoa_code")
    ]
    assert_rows(pdf.drop(columns="cluster_id").itertuples(index=False), expected)
    if expected:
        points = pdf[list(SHARE_COLUMNS)].to_numpy()
        centroids = pdf.groupby("cluster_id")[list(SHARE_COLUMNS)].mean()
        assert list(centroids.index) == list(
            range(min(4, len(np.unique(points, axis=0))))
        )
        squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        assigned_distances = squared_distances[np.arange(len(points)), pdf.cluster_id]
        assert (
            np.mean(assigned_distances <= squared_distances.min(axis=1) + 1e-12) >= 0.99
        )
        assert (
            assigned_distances.sum()
            <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
        )


PROPERTIES = [
    regression_equals_least_squares_with_borough_dummies,
    seasonal_fit_equals_proportional_scaling,
    chain_endings_solve_the_linear_system,
    count_forecast_beats_the_month_before,
    penalty_model_is_no_worse_than_type_shares,
    clusters_are_tight_and_stable,
]


@pytest.fixture(scope="module")
def folders(sample_data, sample, messy, empty, tmp_path_factory):
    folders = {
        "sparse sample": str(sample_data / "sf0.001"),
        "sample": sample,
        "messy": messy,
        "empty": empty,
    }
    folders["a handful"] = write_tables(
        tmp_path_factory.mktemp("handful"), make_dirty_tables(seed=2, rows=12)
    )
    return folders


@pytest.mark.parametrize(
    "tables", ["sparse sample", "sample", "messy", "a handful", "empty"]
)
@pytest.mark.parametrize("check", PROPERTIES)
def test_model(spark, folders, check, tables):
    check(spark, folders[tables])


@pytest.mark.parametrize(
    "sun_hours",
    ["0.1 * temp + 0.3 * rainfall + id % 2", "0.7 + id % 2"],
    ids=["dependent", "constant"],
)
def test_slopes_are_null_for_collinear_weather_features(spark, sun_hours):
    rate_exprs = [
        f"sqrt(id) AS {category.lower()}_rate" for category in CRIME_CATEGORIES
    ]
    trend_df = spark.range(40).selectExpr(
        "string(id % 2) AS borough_name",
        "sin(id) AS temp",
        "cos(3 * id) AS rainfall",
        f"double({sun_hours}) AS sun_hours",
        *rate_exprs,
    )
    assert_rows(
        regress_rates(trend_df),
        [(category, 40, None, None, None, None) for category in CRIME_CATEGORIES],
    )


@pytest.mark.parametrize(
    "cells",
    [
        [("a", 2012, 1, 5, 100)],
        [("a", 2012, 1, 5, 100), ("a", 2012, 2, 5, 100)],
        [("a", 2012, 1, 5, 100), ("b", 2013, 2, 900, 7)],
        [
            ("a", 2012, 1, 1, 9),
            ("a", 2012, 2, 7, 9),
            ("b", 2012, 1, 4, 8),
            ("b", 2012, 2, 2, 8),
            ("c", 2013, 3, 6, 5),
        ],
        [
            (str(i), 2012, i + offset, 1 + (7 * i + offset) % 5, 100)
            for i in range(1, 11)
            for offset in range(3)
        ],
        [
            (borough, 2012, month, 10**9 if borough + str(month) == "a1" else month, 50)
            for borough in "abc"
            for month in (1, 2, 3)
        ],
    ],
    ids=[
        "one cell",
        "flat",
        "no overlap",
        "two islands",
        "long chain",
        "one flooded cell",
    ],
)
def test_seasonal_fit_matches_marginal_totals_on_edge_cases(spark, cells):
    panel_df = spark.createDataFrame(
        cells, "borough_name string, year int, month int, facts bigint, population int"
    )
    fitted_df, margin_error = fit_factors(TableStore(spark).publish("cells", panel_df))
    for margin in ("borough_name", "year", "month"):
        totals_pdf = fitted_df.toPandas().groupby(margin)[["facts", "fitted"]].sum()
        assert list(totals_pdf.fitted) == approx(list(totals_pdf.facts), rel=1e-8)
    assert margin_error < 1e-8


def test_seasonal_fit_logs_convergence(spark, town, caplog):
    with caplog.at_level("INFO", "blotter"):
        seasonal_factor_fit(
            spark, town(city_street=[report("a"), report("b", "2016-07")]).feeds.folder
        )
    assert "The seasonal fit converged" in caplog.text


def test_fit_raises_on_non_convergence(spark, town, monkeypatch):
    monkeypatch.setattr(seasonal_factors, "MAX_SCALING_PASSES", 1)
    monkeypatch.setattr(seasonal_factors, "MARGIN_TOLERANCE", -1.0)
    with pytest.raises(NotConverged, match="seasonal fit"):
        seasonal_factor_fit(spark, town(city_street=[report("a")]).feeds.folder)
    monkeypatch.setattr(area_clusters, "MAX_PASSES", 1)
    with pytest.raises(NotConverged, match="clusters"):
        cluster_areas(
            spark.range(50).withColumns(dict.fromkeys(SHARE_COLUMNS, sqrt("id")))
        )


TRANSITIONS_SCHEMA = (
    "outcome string, next_outcome string, spells bigint, chance double, category string"
)


def test_absorption_probabilities_converge_for_slowly_absorbing_cycles(spark):
    transitions = [
        ("open", "heard", 10, 0.2, "No Consequence"),
        ("open", None, 10, 0.8, "No Consequence"),
        ("heard", "open", 20, 0.05, "Penalty Issued"),
        ("heard", None, 20, 0.95, "Penalty Issued"),
        ("warned", None, 1, 1.0, "Warning"),
        ("adjourned", "listed", 1000, 0.999, "No Consequence"),
        ("adjourned", None, 1000, 0.001, "No Consequence"),
        ("listed", "adjourned", 1000, 0.999, "Penalty Issued"),
        ("listed", None, 1000, 0.001, "Penalty Issued"),
    ]
    expected = [
        ("open", 10, 80 / 99, 19 / 99, 0.0),
        ("heard", 20, 4 / 99, 95 / 99, 0.0),
        ("warned", 1, 0.0, 0.0, 1.0),
    ]
    expected += [
        ("adjourned", 1000, 1000 / 1999, 999 / 1999, 0.0),
        ("listed", 1000, 999 / 1999, 1000 / 1999, 0.0),
    ]
    probs_df = compute_absorption_probabilities(
        spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
    )
    assert_rows(probs_df, expected)
    assert probs_df.where("p_warning = 0").count() == 4


def test_non_absorbing_chain_raises(spark, monkeypatch):
    monkeypatch.setattr(outcome_chains, "MAX_DOUBLINGS", 2)
    with pytest.raises(NotConverged, match="never end"):
        compute_absorption_probabilities(
            spark.createDataFrame(
                [("open", "open", 1, 1.0, "Warning")], TRANSITIONS_SCHEMA
            )
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_count_forecast_adapts_to_force_that_starts_reporting_late(
    spark, sample_data, tmp_path, scale
):
    for name in (*warehouse_inputs(), "label_rules"):
        shutil.copyfile(
            sample_data / scale / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )
    rewrite_table(
        tmp_path,
        "metro_street",
        lambda table: table.filter(pc.field("crime_month") >= "2015-09"),
    )
    count_forecast_beats_the_month_before(spark, str(tmp_path))


def test_count_forecast_has_no_lookahead_and_is_robust_to_outliers(spark, town):
    rng = np.random.default_rng(5)
    months = [
        year * 100 + month for year in range(2012, 2017) for month in range(1, 13)
    ]
    rows = [
        (
            borough,
            100,
            month,
            1,
            category,
            10**6 if (borough, month) == ("a", 201509) else int(rng.poisson(20)),
        )
        for borough in "abc"
        for category in CRIME_CATEGORIES
        for month in months
    ]
    series_df = spark.createDataFrame(
        rows,
        "borough_name string, grid_id bigint, date_key int, all_facts bigint, category string, facts bigint",
    )
    altered_df = series_df.withColumn(
        "facts", expr("IF(date_key >= 201607, facts * 9, facts)")
    )
    store, weather = TableStore(spark), town().weather
    forecast_df, altered_forecast_df = (
        forecast_counts(df, weather, store, 201601) for df in (series_df, altered_df)
    )
    assert_rows(
        *(
            df.where("date_key <= 201607").drop("actual")
            for df in (forecast_df, altered_forecast_df)
        )
    )
    model_sse, naive_sse = forecast_df.selectExpr(
        "sum(pow(predicted - actual, 2))", "sum(pow(previous - actual, 2))"
    ).first()
    assert model_sse <= 0.9 * naive_sse and COUNT_MODEL in store


def test_penalty_model_has_no_target_leakage_and_handles_unseen_types(spark, town):
    train_rows = [
        report(f"t{n}", "2015-06", outcome="Fined" if n < 2 else None) for n in range(8)
    ]
    test_rows = [
        report("fined", outcome="Fined"),
        report("open"),
        report("unseen", area="S1", crime_type="Fraud"),
    ]
    probs_df = penalty_propensity(
        spark, town(city_street=train_rows + test_rows).feeds.folder
    )
    assert_rows(
        probs_df.select("source_id", "probability"),
        [("fined", 0.25), ("open", 0.25), ("unseen", 0.25)],
    )


def test_borough_effect_applies_only_when_consistent_across_years(spark):
    def fit_borough_factors(high_rate_condition):
        columns = [
            "'theft' AS type_key",
            "'1' AS month",
            "string(id % 2) AS borough_name",
            "id DIV 2 % 2 AS year",
        ]
        df = spark.range(4000).selectExpr(
            *columns, f"id DIV 4 % 10 < IF({high_rate_condition}, 4, 2) AS penalised"
        )
        return {
            row.level: row.value
            for row in train_penalty_model(df)
            .where("factor = 'borough_name'")
            .collect()
        }

    consistent = fit_borough_factors("borough_name = '1'")
    assert consistent["0"] < 0.7 and consistent["1"] > 1.4
    inconsistent = fit_borough_factors(
        "borough_name = '1' AND year = 0 OR borough_name = '0' AND year = 1 AND id < 2000"
    )
    assert inconsistent == {"0": 1, "1": 1}


@pytest.mark.parametrize("mixes", [1, 3, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, mixes):
    theft_share = col("id") % mixes / mixes
    df = spark.range(20).withColumns(
        dict(zip(SHARE_COLUMNS, [theft_share, 1 - theft_share, lit(0.0), lit(0.0)]))
    )
    assignments = (
        cluster_areas(df).select(SHARE_COLUMNS[0], "cluster_id").distinct().collect()
    )
    assert len(assignments) == mixes and {row.cluster_id for row in assignments} == set(
        range(min(mixes, 4))
    )
