"""Tests that corrections and restatements match a full rebuild, and that growing state is rebucketed."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from blotter.operators.incidents import COPIES_PER_BLOCK
from blotter.plans.incremental.cases import accumulate_batch
from blotter.plans.incremental.receipts import RewrittenDelivery
from blotter.plans.warehouse import corrections
from blotter.plans.warehouse.corrections import (
    CORRECTIONS,
    compare_deliveries,
    correct_deliveries,
)
from blotter.plans.warehouse.model import open_warehouse
from blotter.plans.warehouse.restatements import preview_figures, restate_figures
from blotter.plans.warehouse.tables import DICTIONARIES, LABEL_ID_COLUMNS
from blotter.plans.warehouse.verification import verify_warehouse
from blotter.plans.warehouse.withdrawals import withdraw_deliveries
from blotter.sources import buckets
from blotter.sources.schemas import SchemaError
from blotter.sources.store import TableStore
from tests.made_up import make_dirty_tables, report, write_tables
from tests.support import assert_rows, assert_same_warehouse, get_query_plan
from tests.test_intake import MONDAY, report_without_id, write_street_file
from tests.test_revisions import build_store, copy_warehouse, write_selected_tables


def test_incoming_rows_are_diffed_per_delivery_date(spark, town, tmp_path):
    cases = {
        "new": ("", "ab", (0, 2, 0)),
        "identical": ("abb", "bab", (3, 0, 0)),
        "grown": ("ab", "abbc", (2, 2, 0)),
        "shrunk": ("abb", "b", (1, 0, 2)),
        "altered": ("ab", "ac", (1, 1, 1)),
        "unrelated": ("a", "b", (0, 1, 1)),
    }
    cases_by_date = {
        MONDAY + timedelta(offset): (verdict, *case)
        for offset, (verdict, case) in enumerate(cases.items())
    }
    existing_rows, incoming_rows = (
        [
            report(crime_id, delivered=day)
            for day, case in cases_by_date.items()
            for crime_id in case[i]
        ]
        for i in (1, 2)
    )
    files = {
        "city_street": [
            write_street_file(tmp_path / f"{name}.parquet", *incoming_rows)
            for name in ("file", "its copy")
        ]
    }
    diff_df = compare_deliveries(
        spark,
        town(
            city_street=[*existing_rows, report_without_id(date(2016, 7, 1))]
        ).feeds.folder,
        files,
    )
    assert_rows(
        diff_df,
        [
            ("city_street", day, *counts, verdict)
            for day, (verdict, _, _, counts) in cases_by_date.items()
        ],
    )


def test_correction_matches_full_rebuild(spark, messy_warehouse, tmp_path):
    store = copy_warehouse(spark, messy_warehouse, tmp_path)
    tables = make_dirty_tables()
    rng = random.Random(5)

    def make_correction(rows):
        modified_rows = [
            (rng.choice(rows)[0], *row[1:]) if rng.random() < 0.2 else row
            for row in rows
        ]
        reissued_rows = [
            row
            for row in modified_rows
            for _ in range(rng.choice((0, 1, 1, 1, 2)))
            if row[-1].day % 3
        ]
        return reissued_rows, [
            row
            for row in rows
            if row[-1] not in {reissued[-1] for reissued in reissued_rows}
        ]

    splits = {
        name: make_correction(tables[name])
        for name in ("city_street", "metro_street", "metro_outcome")
    }
    incoming_dir = write_selected_tables(
        tmp_path / "sent", **{name: reissued for name, (reissued, _) in splits.items()}
    )
    files = {name: [f"{incoming_dir}/{name}.parquet"] for name in splits}
    diff_df = correct_deliveries(spark, store.folder, files, max_shrinkage=1)
    assert all(
        diff_df.agg(
            F.sum("kept_rows"), F.sum("added_rows"), F.sum("removed_rows")
        ).first()
    )
    assert_rows(store.read(CORRECTIONS).drop("offer_no"), diff_df)

    commit = store.latest()
    assert_rows(
        correct_deliveries(spark, store.folder, files).select("verdict").distinct(),
        [("identical",)],
    )
    assert store.latest() == commit
    corrected_dir = write_tables(
        tmp_path / "corrected",
        tables | {name: new + old for name, (new, old) in splits.items()},
    )
    assert_same_warehouse(
        store,
        build_store(spark, corrected_dir),
        ["crime_id", *LABEL_ID_COLUMNS, *DICTIONARIES.values()],
    )
    journal_df, delivered_df = (
        open_warehouse(spark, path).delivered_rows()
        for path in (store.folder, corrected_dir)
    )
    assert_rows(journal_df[delivered_df.columns], delivered_df)
    assert verify_warehouse(spark, store.folder).filter("NOT agrees").isEmpty()


def test_correction_can_add_more_duplicates_than_block_size(spark, town, tmp_path):
    store = build_store(
        spark, town(city_street=[report_without_id(MONDAY)]).feeds.folder
    )
    num_copies = COPIES_PER_BLOCK + 3
    file = write_street_file(
        tmp_path / "many.parquet", *[report_without_id(MONDAY)] * num_copies
    )
    correct_deliveries(spark, store.folder, {"city_street": [file]})
    assert store.read("fact_crime").count() == num_copies

    commit = store.latest()
    truncated_file = write_street_file(
        tmp_path / "few.parquet", report_without_id(MONDAY)
    )
    with pytest.raises(
        RewrittenDelivery, match=f"lose {num_copies - 1} of the {num_copies} rows"
    ):
        correct_deliveries(spark, store.folder, {"city_street": [truncated_file]})
    assert correct_deliveries(
        spark,
        store.folder,
        {"city_street": [write_street_file(tmp_path / "void.parquet")]},
    ).isEmpty()
    assert store.latest() == commit


def test_failed_correction_publishes_nothing(
    spark, messy_warehouse, tmp_path, monkeypatch
):
    store = copy_warehouse(spark, messy_warehouse, tmp_path)
    commit = store.latest()
    files = {
        "city_street": [
            write_street_file(
                tmp_path / "new.parquet", report_without_id(date(2019, 1, 1))
            )
        ]
    }
    monkeypatch.setattr(corrections, "supersede", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        correct_deliveries(spark, store.folder, files)
    assert store.latest() == commit


def test_restatement_matches_full_rebuild(spark, messy_warehouse, tmp_path):
    store = copy_warehouse(spark, messy_warehouse, tmp_path)
    tables = make_dirty_tables()
    population_rows = [
        ("Alder Vale", 900, 901, 902, 903, None),
        ("No Weather", 1, 2, 3, 4, 5),
    ]
    weather_tables = {
        name: [*tables[name][::2], ("2016-06", 999, "3")]
        for name in tables
        if name.startswith("weather")
    }
    restated_dir = write_tables(
        tmp_path / "restated",
        {**tables, **weather_tables, "borough_pop": population_rows},
    )
    changes_df = restate_figures(spark, store.folder, restated_dir)
    assert_rows(
        changes_df.filter("facts > 0").select("change").distinct(),
        [("added",), ("corrected",), ("removed",)],
    )
    assert_same_warehouse(store, build_store(spark, restated_dir))
    commit = store.latest()
    assert (
        restate_figures(spark, store.folder, restated_dir).isEmpty()
        and store.latest() == commit
    )


def test_population_restatement_does_not_rewrite_facts_or_weather(
    spark, town, tmp_path
):
    store = build_store(
        spark,
        town(
            city_street=[report("a"), report("b"), report("c", area="S1")]
        ).feeds.folder,
    )
    census_rows = [
        ("North Vale", None, None, None, None, 3100),
        ("South Vale", None, None, None, None, 1000),
    ]
    census_dir = write_selected_tables(tmp_path / "census", borough_pop=census_rows)
    tables_before = store.latest().tables
    expected = [
        ("population", 2015, 7, "removed", 2500.0, None, 0),
        ("population", 2016, 7, "corrected", 3000.0, 3100.0, 2),
    ]
    assert_rows(preview_figures(spark, store.folder, census_dir), expected)
    assert_rows(
        restate_figures(spark, store.folder, census_dir).drop("restatement_no"),
        expected,
    )
    assert all(
        store.latest().tables[name] == tables_before[name]
        for name in ("fact_crime", "dim_weather")
    )
    for incomplete_dir in (
        str(tmp_path),
        write_selected_tables(tmp_path / "rain", weather_rain=[]),
    ):
        with pytest.raises(SchemaError):
            restate_figures(spark, store.folder, incomplete_dir)


def test_bucket_count_grows_with_state_size(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("times").alias("times"))

    store, bucket_counts = TableStore(session), []
    for start in range(0, 20_000, 4000):
        batch_df = session.range(start, start + 5000).selectExpr(
            "xxhash64(id) AS id", "1L AS times"
        )
        with store.transaction() as transaction:
            matched_df, _ = accumulate_batch(
                transaction, "counts", batch_df, ["id"], sum_counts
            )
            assert matched_df.count() == (1000 if start else 0)
        bucket_counts.append(store.latest().tables["counts"].buckets.count)
    assert (
        bucket_counts[0] == 2
        and bucket_counts[-1] >= 4
        and all(new == old or new >= 2 * old for old, new in pairwise(bucket_counts))
    )
    assert "ShuffledHashJoin" in get_query_plan(
        matched_df
    ) and "Exchange" not in get_query_plan(matched_df)
    assert_rows(
        sum_counts(store.read("counts")).groupBy("times").count(),
        [(1, 17_000), (2, 4000)],
    )
