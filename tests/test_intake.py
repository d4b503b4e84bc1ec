"""Tests for fully or partially resent files and for incremental merge state."""

import re
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.operators.reshape import union_all
from blotter.plans.incremental import cases
from blotter.plans.incremental.cases import MAX_BATCHES, accumulate_batch, merge_cases
from blotter.plans.incremental.efficiency import (
    CURRENT_EFFICIENCY,
    efficiency_mart_refresh,
)
from blotter.plans.incremental.outcomes import CURRENT_OUTCOMES, late_outcome_merge
from blotter.plans.incremental.receipts import (
    RewrittenDelivery,
    build_receipts,
    classify_files,
    fingerprint_parts,
)
from blotter.plans.incremental.timeline import CURRENT_TIMELINE, delivery_merge
from blotter.plans.warehouse.full_load import build_warehouse
from blotter.sources.schemas import get_schema
from blotter.sources.scratch import snapshot
from blotter.sources.store import TableStore
from blotter.streaming.outcomes import OUTCOME_MATCHES, merge_matches
from tests.made_up import ASB, outcome, report, write_table
from tests.support import assert_rows, get_query_plan, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2016, 8, day) for day in (1, 2, 3))


def report_without_id(day: date, area: str = "N1") -> tuple:
    return report(None, area=area, crime_type=ASB, delivered=day)


def write_street_file(path: Path, *rows: tuple) -> str:
    write_table(path, "city_street", rows)
    return str(path)


def get_intake_statuses(
    spark, loaded_rows: list[tuple], incoming_files: dict[str, list], **options
):
    """Return the status of each incoming file, given a previously loaded file containing ``loaded_rows``."""

    def build_fingerprints(rows_by_file: dict[str, list]):
        rows = [
            (row, name) for name, file_rows in rows_by_file.items() for row in file_rows
        ]
        df = spark.createDataFrame(
            rows, f"row struct<{get_schema('city_street')}>, file string"
        ).coalesce(1)
        fingerprint_dfs = [
            fingerprint_parts(
                df.filter(col("file") == name).select("row.*"), "t", lit(name)
            )
            for name in rows_by_file
        ]
        return snapshot(union_all(fingerprint_dfs))

    state_columns = {"is_known": lit(False), "status": lit("loaded"), "version": lit(0)}
    receipts_df = build_receipts(
        build_fingerprints({"first": loaded_rows}).withColumns(state_columns), 0
    )
    files_df = spark.createDataFrame(
        [("t", name) for name in incoming_files], "table_name string, file string"
    )
    return (
        classify_files(
            build_fingerprints(incoming_files), files_df, receipts_df, **options
        )
        .select("file", "status")
        .distinct()
    )


def test_part_is_duplicate_only_if_rows_and_their_counts_match(spark):
    a = report("a", area=None, crime_type="x")
    b = report("b")
    c = report("c", delivered=TUESDAY)
    test_cases = {
        "reordered": ([c, b, a, b], "resent"),
        "one day": ([c], "resent"),
        "with a new day": ([c, report_without_id(WEDNESDAY)], "refused"),
        "a repeat fewer": ([a, b], "loaded"),
        "null moved": ([report("a", area="x", crime_type=None), b, b], "loaded"),
        "with a note": ([(*c[:5], "note", TUESDAY)], "loaded"),
        "twin 1": ([report_without_id(MONDAY)], "loaded"),
        "twin 2": ([report_without_id(MONDAY)], "resent"),
        "void 1": ([], "loaded"),
        "void 2": ([], "loaded"),
    }
    statuses_df = get_intake_statuses(
        spark, [a, b, b, c], {name: rows for name, (rows, _) in test_cases.items()}
    )
    assert_rows(
        statuses_df, [(name, status) for name, (_, status) in test_cases.items()]
    )


@pytest.mark.parametrize(
    ("are_cut_freely", "of_overlap"), [(False, "refused"), (True, "loaded")]
)
def test_part_duplicated_within_batch_is_loaded_from_larger_file(
    spark, are_cut_freely, of_overlap
):
    old_row = report("old", delivered=date(2016, 7, 1))
    new_row = report("fresh", delivered=date(2016, 9, 1))
    test_cases = {
        "an extract": ([report_without_id(MONDAY)], "resent"),
        "the week": (
            [
                report_without_id(MONDAY),
                report_without_id(TUESDAY),
                report_without_id(TUESDAY, "S1"),
            ],
            "loaded",
        ),
        "an overlap": (
            [report_without_id(MONDAY), report_without_id(WEDNESDAY)],
            of_overlap,
        ),
        "old and fresh": ([old_row, new_row], "resent"),
        "only fresh": ([new_row], "loaded"),
    }
    statuses_df = get_intake_statuses(
        spark,
        [old_row],
        {name: case[0] for name, case in test_cases.items()},
        are_cut_freely=are_cut_freely,
    )
    assert_rows(
        statuses_df, [(name, status) for name, (_, status) in test_cases.items()]
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (partial(delivery_merge, cutoffs=[]), CURRENT_TIMELINE),
        (partial(late_outcome_merge, cutoff=date.max), CURRENT_OUTCOMES),
        (partial(efficiency_mart_refresh, cutoff=date.max), CURRENT_EFFICIENCY),
    ],
)
def test_duplicate_of_merged_file_adds_no_rows(spark, town, tmp_path, merge, table):
    folder = town().feeds.folder
    store = TableStore(spark, tmp_path)
    feeds = {
        "river_street": [report_without_id(MONDAY), report("a")],
        "river_outcome": [outcome("a")],
    }
    results = []
    for file in ("first", "copy"):
        for name, rows in feeds.items():
            write_table(Path(folder, f"{name}.parquet", f"{file}.parquet"), name, rows)
        merge(spark, folder, store.folder, forces=["river"])
        results.append(collect_rows(store.read(table)))
    assert results[0] and store.latest().number == 2
    assert_rows(*results)


def test_merge_rejects_file_that_repeats_one_date_and_changes_another(
    spark, town, tmp_path
):
    merge = partial(delivery_merge, spark, output_dir=str(tmp_path), cutoffs=[])
    merge(
        town(
            city_street=[report_without_id(MONDAY), report_without_id(TUESDAY)]
        ).feeds.folder
    )
    with pytest.raises(RewrittenDelivery, match="2016-08-02"):
        merge(
            town(
                city_street=[
                    report_without_id(MONDAY),
                    report_without_id(TUESDAY),
                    report_without_id(TUESDAY),
                ]
            ).feeds.folder
        )


def test_history_is_hash_joined_without_sort_or_shuffle_unless_batch_exceeds_limit(
    spark, town, monkeypatch
):
    feeds = town(city_street=[report("a")]).feeds
    with TableStore(spark).transaction() as transaction:
        merge = partial(merge_cases, transaction, "cases", feeds.rows(), feeds.forces)
        merge()
        join_to_scan_match = re.search(
            r"ShuffledHashJoin [^\n]*LeftSemi, BuildRight(.*?)FileScan",
            get_query_plan(merge()),
            re.S,
        )
        assert not re.search("Sort|Exchange", join_to_scan_match[1])
        monkeypatch.setattr(cases, "HASH_JOIN_LIMIT_BYTES", 0)
        assert re.search("SortMergeJoin .*LeftSemi", get_query_plan(merge()))


def test_file_count_stays_bounded_across_fifty_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("times").alias("times"))

    store = TableStore(session)
    batch_df = session.range(0, 20, numPartitions=1).selectExpr("id", "1L AS times")
    for _ in range(50):
        with store.transaction() as transaction:
            accumulate_batch(transaction, "counts", batch_df, ["id"], sum_counts)
        assert (
            len(list(Path(*store.paths("counts")).glob("*/*.parquet")))
            <= 2 * MAX_BATCHES
        )
    assert_rows(sum_counts(store.read("counts")), [(key, 50) for key in range(20)])


def test_state_compaction_preserves_cases_and_matches(spark, town, monkeypatch):
    monkeypatch.setattr(cases, "MAX_BATCHES", 1)
    store = TableStore(spark)
    for month in ("2016-07", "2016-08"):
        feeds = town(
            city_street=[report("a"), report_without_id(MONDAY)],
            city_outcome=[outcome("a", month)],
        ).feeds
        with store.transaction() as transaction:
            updated_cases_df = merge_cases(
                transaction, "cases", feeds.rows(), feeds.forces
            )
            merge_matches(transaction, feeds.rows())
    assert_rows(
        updated_cases_df.select("generated", "before.report_rows", "report_rows"),
        [(False, 1, 2), (True, 1, 2)],
    )
    assert_rows(
        store.read(OUTCOME_MATCHES).select("outcome_date"), [(201607,), (201608,)]
    )
