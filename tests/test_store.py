"""Tests for table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from blotter.sources.scratch import passing_snapshots, get_checkpoint_dir, snapshot
from blotter.sources.store import TableStore
from tests.support import assert_rows


def test_transactions_are_atomic_and_isolated(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    original_df = store.publish("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        transaction.replace("numbers", spark.range(5))
        transaction.replace("others", spark.range(1))
        transaction.mark_applied("delivery")
        assert (transaction.read("numbers").count(), store.read("numbers").count()) == (
            5,
            2,
        )
        raise RuntimeError
    reopened_store = TableStore(spark, store.folder)
    assert reopened_store.read("numbers").count() == 2
    assert "others" not in reopened_store and not reopened_store.has_applied("delivery")
    store.publish("numbers", spark.range(3))
    assert (reopened_store.read("numbers").count(), original_df.count()) == (3, 2)
    assert len(store.superseded_paths()) == 3 and not set(
        store.superseded_paths()
    ) & set(store.paths("numbers"))


def test_concurrent_write_fails_second_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.replace("numbers", spark.range(1))
        TableStore(spark, store.folder).publish("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_latest_returns_most_recent_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    for batch_id in range(13):
        with store.transaction() as transaction:
            transaction.mark_applied("stream", batch_id)
        assert TableStore(spark, store.folder).latest().applied == {"stream": batch_id}
    assert store.has_applied("stream", 12) and not store.has_applied("stream", 13)


def test_append_conforms_rows_to_declared_schema(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    with store.transaction() as transaction:
        transaction.create(
            "table",
            spark.createDataFrame([], "month int, amount bigint").schema,
            ["month"],
        )
        assert transaction.read("table").isEmpty()
        for month in (1, 2):
            transaction.append(
                "table",
                spark.createDataFrame(
                    [("extra", 5, month)], "other string, amount int, month int"
                ),
            )
    assert store.read("table").dtypes == [("month", "int"), ("amount", "bigint")]
    assert_rows(store.read("table"), [(1, 5), (2, 5)])


def test_split_publishes_empty_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    with store.transaction() as transaction:
        transaction.split(
            spark.range(3),
            when(col("id") < 2, "low").otherwise("high"),
            dict.fromkeys(["low", "high", "none"], ["id"]),
        )
    assert [store.read(name).count() for name in ("low", "high", "none")] == [2, 1, 0]


def test_split_allows_special_characters_in_table_names_and_rejects_unmatched_rows(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path / "a store")
    with store.transaction() as transaction:
        transaction.split(spark.range(3), lit("st mary's"), {"st mary's": ["id"]})
        with pytest.raises(ValueError, match="none of the tables"):
            transaction.split(
                spark.range(3), when(col("id") < 2, "low"), {"low": ["id"]}
            )
    assert store.read("st mary's").count() == 3


def test_upserts_and_deletes_rewrite_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    batches = [
        {"a": 1, "b": 1, "c": None, "z": 9},
        {"a": 2, "d": 0},
        {"a": None, "b": 3},
        {"x": None},
        {"d": None},
    ]
    expected, untouched_files = {}, set()

    def make_df(rows):
        return spark.createDataFrame(
            [(key, month or None) for key, month in rows], "key string, month int"
        )

    for batch in batches:
        added = [(key, month) for key, month in batch.items() if month is not None]
        removed = [(key, expected.pop(key)) for key in batch if key in expected]
        with store.transaction() as transaction:
            transaction.revise("table", make_df(added), make_df(removed), "month")
        expected.update(added)
        assert_rows(
            TableStore(spark, store.folder).read("table"), make_df(expected.items())
        )
        untouched_files.update(
            uri for uri in store.read("table").inputFiles() if "month=9" in uri
        )
    assert len(untouched_files) == 1


def test_bucketed_table_exposes_only_committed_batches(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")

    def write_batch(*range_args, overwrite=False):
        return transaction.accumulate(
            "table", spark.range(*range_args), ["id"], overwrite
        )

    with store.transaction() as transaction:
        write_batch(2)
    first_batch_df = store.read("table")
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        write_batch(50, 60)
        raise RuntimeError
    with store.transaction() as transaction:
        assert write_batch(0).isEmpty()
        assert_rows(write_batch(1, 3), [(1,), (2,)])
    assert_rows(
        TableStore(spark.newSession(), store.folder).read("table"),
        [(0,), (1,), (1,), (2,)],
    )
    assert first_batch_df.count() == 2 and len(store.paths("table")) == 1
    with pytest.raises(
        ValueError, match="bucketed"
    ), store.transaction() as transaction:
        transaction.append("table", first_batch_df)
    with store.transaction() as transaction:
        write_batch(7, 8, overwrite=True)
    assert_rows(store.read("table"), [(7,)])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def test_snapshots_use_checkpoint_dir_and_temporary_snapshots_are_deleted(spark):
    persistent_df = snapshot(spark.range(3))
    with passing_snapshots(spark) as temp_snapshot:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in temp_snapshot(spark.range(3)).inputFiles()
        ]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
            for path in files
        )
    assert files and not any(path.exists() for path in files)
    assert persistent_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
