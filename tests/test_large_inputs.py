"""Tests for inputs too large for one task: multiline CSV files, feed lookups and high-cardinality labels."""

import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    spark_partition_id,
    substring,
)

from blotter.operators.dictionaries import extend_dictionaries
from blotter.plans.quality.fanout import incident_lookup
from blotter.plans.quality.lineage import row_fates
from blotter.plans.staging.imports import import_sender_files, stage_feeds
from blotter.sources.feeds import Feeds
from blotter.sources.flat_files import read_csv
from blotter.sources.schemas import get_schema
from blotter.sources.scratch import snapshot
from tests.made_up import DELIVERED, report
from tests.support import assert_rows, get_query_plan
from tests.test_flat_files import FRAGMENTS, write_csv_tables

STREET_SCHEMA = get_schema("city_street")


def make_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with a 4 KB split size and no partition coalescing, to simulate large files."""
    return make_session(
        spark,
        **{
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def edge_case_rows() -> list[tuple]:
    rng = random.Random(5)

    def make_text() -> str:
        return "".join(
            rng.choices([*FRAGMENTS, "\r\n", '"\n', "plain"], k=rng.randrange(8))
        )

    rows = [
        (f"id{i}", make_text(), make_text(), "Theft", None, make_text(), DELIVERED)
        for i in range(1500)
    ]
    return [
        *rows[:700],
        ("long", None, None, None, None, 'a ""line"",\r\n\n' * 2000, DELIVERED),
        *rows[690:],
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(spark, cramped, tmp_path, line_end):
    folder = write_csv_tables(
        tmp_path / "delivery", {"city_street": edge_case_rows()}, line_end
    )
    unsplit_df, split_df = (
        read_csv(session, f"{folder}/city_street.csv", STREET_SCHEMA, line_end != "\n")
        for session in (spark, cramped)
    )
    assert len(split_df.inputFiles()) > 10 and len(unsplit_df.inputFiles()) == 1
    assert_rows(
        unsplit_df, [tuple(value or None for value in row) for row in edge_case_rows()]
    )
    assert_rows(split_df, unsplit_df)
    assert (
        split_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(edge_case_rows()) / 4
    )


def test_splitting_large_sender_file_preserves_rows(spark, cramped, tmp_path):
    folder = write_csv_tables(tmp_path / "delivery", {"city_street": edge_case_rows()})
    import_sender_files(cramped, folder, str(tmp_path / "staged"))
    staged_df = Feeds(cramped, tmp_path / "staged").table("city_street")
    assert_rows(
        staged_df, [tuple(value or None for value in row) for row in edge_case_rows()]
    )


# These malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("header", "lines", "fault"),
    [
        ("a,c", "", "header does not conform"),
        ("﻿A,b", '1,"open\n', "never closed"),
        ("a,b", '1,5" nail\n2,6" nail\n', "unquoted value holds a quote"),
        ("a,b", "one,x\n", "MALFORMED"),
    ],
)
def test_malformed_large_csv_raises_on_read(
    spark, cramped, tmp_path, header, lines, fault
):
    Path(tmp_path, "file.csv").write_text(
        f"{header}\n{lines}" + "1,fine\n" * 3000, encoding="utf-8"
    )
    with pytest.raises(Exception, match=fault):
        read_csv(cramped, str(tmp_path), "a int, b string").collect()


@pytest.mark.parametrize(
    ("index_ids", "least", "most"), [(False, 18_000, 20_000), (True, 1, 3000)]
)
def test_indexed_lookup_skips_most_row_groups(spark, tmp_path, index_ids, least, most):
    session = make_session(spark, **{"parquet.block.size": "65536"})
    ids = [sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    folder = write_csv_tables(
        tmp_path / "delivery", {"metro_street": list(map(report, ids))}
    )
    stage_feeds(session, folder, str(tmp_path / "staged"), index_ids=index_ids)
    result_df = incident_lookup(session, str(tmp_path / "staged"), ids[7])
    assert [row.crime_id for row in result_df.collect()] == [ids[7]]
    scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
    assert least <= rows_read <= most

    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    lineage_df = row_fates(session, str(tmp_path / "staged"), ids[:20])
    assert all(
        "In(crime_id" in line
        for line in get_query_plan(lineage_df).splitlines()
        if "PushedFilters" in line
    )
    assert_rows(
        lineage_df.select("crime_id", "fate"),
        [(crime_id, "incident") for crime_id in ids[:20]],
    )


def test_million_labels_get_sequential_ids_across_multiple_tasks(spark):
    labels_df = spark.range(1_000_000).selectExpr(
        "format_string('Type %07d', id) AS crime_type",
        "'Fined' AS first_outcome",
        "string(NULL) AS final_outcome",
    )
    schema = "label_kind string, label_id int, label string"
    existing_df = spark.createDataFrame([("crime_type", 40, "TYPE 0000000")], schema)
    snapshots = []

    def record_snapshot(df):
        snapshots.append(snapshot(df))
        return snapshots[-1]

    entries_df = extend_dictionaries(existing_df, labels_df, record_snapshot)
    has_expected_id = col("label_id") == 40 + substring("label", 6, 7).try_cast("int")
    counts_df = entries_df.groupBy("label_kind").agg(
        count("*"), count_if(has_expected_id), F.min("label_id")
    )
    assert_rows(
        counts_df,
        [("crime_type", 1_000_000, 1_000_000, 40), ("first_outcome", 1, 0, 1)],
    )
    assert (
        snapshots[0].groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 400_000
    )
