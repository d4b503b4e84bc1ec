"""How many bytes the steps of a load shuffle and store. All ids and incidents are made up for the tests."""

import shutil
from contextlib import ExitStack

import pytest

from blotter import session as sessions
from blotter.operators import incidents as incident_operators
from blotter.operators import joins
from blotter.operators.dictionaries import encode_labels
from blotter.operators.ids import pack_ids, unpack_ids
from blotter.operators.incidents import (
    CASE_KEY,
    build_case_batch,
    case_files,
    build_case_files_for_keys,
    combine_cases,
)
from blotter.plans.incremental.cases import merge_cases
from blotter.operators.joins import join_sparse
from blotter.plans.incremental.timeline import CURRENT_TIMELINE, merge_timeline
from blotter.plans.warehouse.advance import _release_held_incidents
from blotter.plans.warehouse.force_load import (
    REJECTED_INCIDENTS,
    _stage_cases,
    read_loaded_incidents,
)
from blotter.plans.warehouse.full_load import (
    LoadStopped,
    load_warehouse,
    reconcile_facts,
)
from blotter.plans.warehouse.incidents import write_dim_crime, write_facts
from blotter.plans.warehouse.journal import join_superseded_cases
from blotter.plans.warehouse.model import open_warehouse
from blotter.plans.warehouse.tables import (
    CASE_FILES,
    DIM_CRIME,
    FACT_CRIME,
    ConstraintError,
    rebalance_by_month,
    check_tables,
)
from blotter.plans.warehouse.verification import compare_rows
from blotter.sources import buckets
from blotter.sources.feeds import Feeds
from blotter.sources.filesystem import Location
from blotter.sources.scratch import snapshot
from blotter.sources.store import TableFiles, TableStore
from tests.made_up import report
from tests.support import assert_rows, assert_same_warehouse, measure_shuffle_bytes

ROWS = 20_000

# Size of ROWS IDs stored as hex strings.
ID_BYTES = 64 * ROWS

EDGE_CASE_IDS = [
    None,
    "",
    "0",
    "00",
    "0a",
    "0A",
    "a",
    "abc",
    "0abc",
    "ab ",
    "zz",
    "é",
    "\x01ab",
    "asb-ab-1",
    "f" * 64,
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def incidents(spark):
    id_exprs = "sha2(string(id), 256) AS crime_id", "sha2(string(id), 256) AS source_id"
    return spark.range(0, ROWS, numPartitions=2).selectExpr(
        *id_exprs, "int(201601 + id % 3) AS crime_date"
    )


def make_delivery_df(spark):
    return incidents(spark).selectExpr(
        "crime_id",
        "'2016-01' AS month_text",
        "'A1' AS lsoa_code",
        "'Burglary' AS crime_type",
        "'Fined' AS outcome",
        "DATE '2016-02-01' AS delivered_on",
        "'city' AS force_name",
        "'street' AS feed",
        "'city_street' AS table_name",
    )


def make_edge_case_ids_df(spark):
    return spark.createDataFrame(
        [(a, b) for a in EDGE_CASE_IDS for b in EDGE_CASE_IDS],
        "crime_id string, source_id string",
    )


def stored_bytes(df):
    return sum(
        Location.from_uri(df.sparkSession, uri).file_bytes() for uri in df.inputFiles()
    )


def test_packed_ids_round_trip_without_collisions(spark):
    df = make_edge_case_ids_df(spark)
    assert_rows(unpack_ids(pack_ids(df).repartition(2)), df)
    assert pack_ids(df).select("crime_id").distinct().count() == len(EDGE_CASE_IDS)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_handles_null_keys_duplicate_keys_and_saturated_filter(
    large, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df = large.range(600).selectExpr(
        "lower(hex(nullif(id % 400, 7))) AS crime_id", "id"
    )
    lookup_df = snapshot(df.filter("id % 5 = 2").withColumnRenamed("id", "found"))
    for max_words in (joins.SIEVE_LIMIT_WORDS, 1):
        monkeypatch.setattr(joins, "SIEVE_LIMIT_WORDS", max_words)
        assert_rows(
            join_sparse(df, lookup_df, ["crime_id"], how),
            df.join(lookup_df, "crime_id", how),
        )


def test_delete_above_broadcast_limit_does_not_shuffle_remaining_rows(
    large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df, store = incidents(large), TableStore(large)
    deletes_df = snapshot(df.filter("crime_id < '1'").drop("source_id"))
    with store.transaction() as transaction:
        transaction.replace("table", df, ["crime_date"])
        shuffle_bytes = measure_shuffle_bytes(
            large,
            lambda: transaction.revise("table", df.limit(0), deletes_df, "crime_date"),
        )
    assert shuffle_bytes < ID_BYTES / 4
    assert_rows(store.read("table"), df.filter("crime_id >= '1'"))


def test_building_case_files_for_keys_avoids_full_shuffle(large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    expected_df = case_files(make_delivery_df(large).filter("crime_id < '1'"))
    cases_df = build_case_files_for_keys(
        snapshot(expected_df.select(*CASE_KEY)), make_delivery_df(large)
    )
    assert measure_shuffle_bytes(large, cases_df.collect) < ID_BYTES / 2
    assert_rows(cases_df, expected_df)


def test_joining_many_superseded_cases_does_not_shuffle_journal(large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df = snapshot(make_delivery_df(large))
    superseded_df = df.filter("crime_id < '1'").selectExpr(
        "*", "crime_id AS case_id", "3 AS struck_by"
    )
    joined_df = join_superseded_cases(df, snapshot(superseded_df)).select(
        "crime_id", "struck_by"
    )
    assert measure_shuffle_bytes(large, joined_df.collect) < ID_BYTES / 2
    assert_rows(joined_df, df.selectExpr("crime_id", "IF(crime_id < '1', 3, NULL)"))


def test_rebalance_by_month_shuffles_less_than_raw_id_size(large):
    rebalanced_df = rebalance_by_month(incidents(large))
    assert measure_shuffle_bytes(large, rebalanced_df.collect) < ID_BYTES * 0.8
    assert_rows(rebalanced_df, incidents(large))


def test_tables_buckets_and_snapshots_compress_ids(spark):
    df = incidents(spark).drop("source_id")
    with TableStore(spark).transaction() as transaction:
        stored_dfs = (
            transaction.replace("plain", df),
            transaction.accumulate("kept", df, ["crime_id"]),
            snapshot(df),
        )
    assert all(0 < stored_bytes(stored_df) < ID_BYTES * 0.7 for stored_df in stored_dfs)


def test_key_constraints_are_checked_by_hash_and_report_violating_keys(large):
    df = incidents(large).selectExpr("*", "'A1' AS lsoa_code")
    shuffle_bytes = measure_shuffle_bytes(
        large, lambda: check_tables({DIM_CRIME: df, FACT_CRIME: df}, [FACT_CRIME])
    )
    assert shuffle_bytes < ID_BYTES * 0.8
    min_id = df.selectExpr("min(crime_id)").first()[0]
    is_min_id = df.crime_id == min_id
    with pytest.raises(
        ConstraintError,
        match=f"in dim_crime fails for 2 rows, such as {min_id}; .* unique .* {min_id}",
    ):
        check_tables(
            {
                DIM_CRIME: df.filter(~is_min_id),
                FACT_CRIME: df.union(df.filter(is_min_id)),
            },
            [FACT_CRIME],
        )


def test_compare_rows_shuffles_less_than_raw_id_size(large):
    df = incidents(large)
    mismatched_df = (
        compare_rows(df, df.filter("crime_id >= '01'"), ["crime_id"])
        .filter("NOT agrees")
        .select("crime_id")
    )
    assert measure_shuffle_bytes(large, mismatched_df.collect) < 2 * ID_BYTES
    assert_rows(mismatched_df, df.filter("crime_id < '01'").select("crime_id"))


def test_source_id_equal_to_crime_id_is_stored_once_and_others_are_preserved(spark):
    store = TableStore(spark)
    for materialise in (snapshot, lambda df: store.publish("table", df)):
        assert stored_bytes(materialise(incidents(spark))) < ID_BYTES * 0.7
        assert_rows(
            materialise(make_edge_case_ids_df(spark)), make_edge_case_ids_df(spark)
        )


def test_files_with_unencoded_source_ids_remain_readable(spark):
    store = TableStore(spark)
    df = make_edge_case_ids_df(spark)
    df.write.parquet(f"{store.folder}/data/earlier")
    assert_rows(store.scan(TableFiles(["data/earlier"], df.schema.jsonValue())), df)


def test_incidents_join_facts_on_packed_ids(large):
    store = TableStore(large)
    key_exprs = ("'A1' AS lsoa_code", "1L AS weather_id", "2L AS pop_id")
    facts_df = store.publish(
        FACT_CRIME,
        store.publish(DIM_CRIME, incidents(large)).selectExpr("*", *key_exprs),
    )
    loaded_df = read_loaded_incidents(store)
    assert measure_shuffle_bytes(large, loaded_df.collect) < 2 * ID_BYTES * 0.8
    assert_rows(loaded_df, facts_df)


def test_staging_additional_force_shuffles_cases_once(large, town, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    reports = [report(row.crime_id) for row in incidents(large).collect()]
    folder = town(city_street=reports[:5], metro_street=reports).feeds.folder
    store = TableStore(large)
    with store.transaction() as transaction:
        _stage_cases(transaction, Feeds(large, folder, ["city"]), "first")
        shuffle_bytes = measure_shuffle_bytes(
            large,
            lambda: _stage_cases(
                transaction, Feeds(large, folder, ["metro"]), "second"
            ),
        )
    assert shuffle_bytes < 2 * ID_BYTES
    assert [
        store.read(name).count() for name in ("first", "second", REJECTED_INCIDENTS)
    ] == [5, ROWS - 5, 5]


def test_writing_facts_from_stored_dimension_does_not_shuffle(large, messy_warehouse):
    warehouse = open_warehouse(large, messy_warehouse)
    store = TableStore(large)
    with store.transaction() as transaction:
        write_dim_crime(
            transaction,
            encode_labels(warehouse.itemised_timeline(), warehouse.dictionaries),
        )
        assert (
            measure_shuffle_bytes(large, lambda: write_facts(transaction, warehouse))
            == 0
        )
    for name in store.latest().tables:
        assert_rows(store.read(name), warehouse.read(name))


def test_reprocessing_held_incidents_does_not_shuffle(large, messy_warehouse, tmp_path):
    store = TableStore(large, shutil.copytree(messy_warehouse, tmp_path / "warehouse"))
    with store.transaction() as transaction:
        assert (
            measure_shuffle_bytes(
                large,
                lambda: _release_held_incidents(
                    transaction, open_warehouse(large, store.folder)
                ),
            )
            == 0
        )
    assert_same_warehouse(store, TableStore(large, messy_warehouse))


def test_merged_timeline_and_case_tables_are_smaller_than_raw_id_size(spark):
    store = TableStore(spark)
    with store.transaction() as transaction:
        merge_timeline(transaction, make_delivery_df(spark))
    assert all(
        stored_bytes(store.read(name)) < ID_BYTES * 0.8
        for name in store.latest().tables
    )
    assert_rows(
        store.read(CURRENT_TIMELINE).select("crime_id", "source_id"),
        incidents(spark).drop("crime_date"),
    )


def test_reconcile_facts_shuffles_packed_ids_once(large):
    df = incidents(large).selectExpr(
        "crime_id", "source_id", "'city' AS force_name", "201601 AS crime_date"
    )
    unmatched_df = large.range(2).selectExpr(
        "'asb-1'", "string(NULL)", "'city'", "201601"
    )
    counts_df = reconcile_facts(df.union(unmatched_df), df)
    assert measure_shuffle_bytes(large, counts_df.collect) < 2 * ID_BYTES * 0.8
    assert_rows(counts_df, [("city", 201601, ROWS + 2, ROWS + 1, 2, ROWS)])


def test_initial_load_shuffles_packed_ids_once_and_scales_buckets_with_row_count(
    spark, town, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_TASK", 500)
    source = town(
        metro_street=[report(row.crime_id) for row in incidents(spark).collect()]
    )
    store = TableStore(spark)

    def load_cases():
        with pytest.raises(LoadStopped):
            load_warehouse(source, store, stop_after=CASE_FILES)

    assert measure_shuffle_bytes(spark, load_cases) < ID_BYTES * 0.9
    table_files = store.latest().draft[CASE_FILES]
    assert 20 <= table_files.buckets.count <= 80
    assert_rows(
        store.scan(table_files), case_files(source.feeds.rows(), source.feeds.forces)
    )


@pytest.mark.parametrize("crowded_rows", [1, 3, 10**9])
def test_case_files_are_independent_of_skew_threshold(
    spark, messy, monkeypatch, crowded_rows
):
    monkeypatch.setattr(incident_operators, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(incident_operators, "CROWDED_ROWS", crowded_rows)
    feeds = Feeds(spark, messy)
    edge_cases_df = (
        make_edge_case_ids_df(spark)
        .select("crime_id")
        .crossJoin(make_delivery_df(spark).drop("crime_id").limit(1))
    )
    df = feeds.rows().unionByName(edge_cases_df)
    assert_rows(
        build_case_batch(df, feeds.forces).deal(3), case_files(df, feeds.forces)
    )


def test_distinct_rows_of_skewed_id_are_aggregated_before_shuffle(spark):
    areas_df = spark.range(0, 5 * ROWS, numPartitions=2).selectExpr(
        "'a' AS crime_id", "md5(string(id)) AS lsoa_code"
    )
    df = snapshot(
        areas_df.crossJoin(make_delivery_df(spark).drop(*areas_df.columns).limit(1))
    )
    cases_df = build_case_batch(df).deal(3)
    assert measure_shuffle_bytes(spark, cases_df.collect) < 10_000
    assert_rows(cases_df, case_files(df))


def test_large_incident_fact_join_scales_beyond_session_shuffle_partitions(
    large, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_TASK", 1000)
    store = TableStore(large)
    key_exprs = ("'A1' AS lsoa_code", "1L AS weather_id", "2L AS pop_id")
    facts_df = store.publish(
        FACT_CRIME,
        store.publish(DIM_CRIME, incidents(large)).selectExpr("*", *key_exprs),
    )
    assert read_loaded_incidents(store).rdd.getNumPartitions() == ROWS / 1000
    assert_rows(read_loaded_incidents(store), facts_df)


def test_partition_rewrite_limits_rows_sorted_per_task(spark, monkeypatch):
    monkeypatch.setattr(sessions, "SORTED_BYTES_PER_TASK", 100_000)
    df = incidents(spark).coalesce(1)
    with TableStore(spark).transaction() as transaction:
        stored_df = transaction.replace(
            "table", df, ["crime_date"], options={"parquet.block.size": "50000"}
        )
        rewritten_df = transaction.replace("table", stored_df, ["crime_date"])
    task_counts_df = (
        rewritten_df.selectExpr(
            "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
        )
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in task_counts_df.collect()) < ROWS / 5
    assert_rows(rewritten_df, df)


@pytest.mark.parametrize(
    "given, within", [(None, "33554432"), ("1GB", "33554432"), ("16m", "16m")]
)
def test_split_size_is_restored_after_last_overlapping_write(spark, given, within):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    if given:
        session.conf.set(conf_key, given)
    first_write = ExitStack()
    first_write.enter_context(sessions.small_splits(session))
    with pytest.raises(RuntimeError), sessions.small_splits(session):
        first_write.close()
        assert session.conf.get(conf_key) == within
        raise RuntimeError
    assert session.conf.get(conf_key, None) == given


def test_large_batch_after_small_batch_shuffles_packed_ids_and_scales_buckets(
    large, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_TASK", 500)
    large_batch_df = make_delivery_df(large)
    small_batch_df = large_batch_df.filter("crime_id < '01'")
    with TableStore(large).transaction() as transaction:
        merge_cases(transaction, "cases", small_batch_df, ["city"])
        assert (
            measure_shuffle_bytes(
                large,
                lambda: merge_cases(transaction, "cases", large_batch_df, ["city"]),
            )
            < ID_BYTES * 0.9
        )
        assert 20 <= transaction.files("cases").buckets.count <= 80
        assert_rows(
            combine_cases(transaction.read("cases"), ["city"]),
            case_files(large_batch_df.union(small_batch_df), ["city"]),
        )
