"""Tests for query plan properties that affect performance on large, skewed data."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from blotter.operators import incidents as incident_operators
from blotter.operators import joins
from blotter.operators.constraints import find_violations
from blotter.operators.incidents import (
    case_files,
    explode_incidents,
    get_located_incidents,
)
from blotter.plans.forecast.backtests import category_matrix, forecast_backtest
from blotter.plans.incremental.cases import merge_cases
from blotter.plans.incremental.timeline import delivery_merge
from blotter.plans.marts.drilldown import build_detail_rows
from blotter.plans.quality.fanout import incident_lookup
from blotter.plans.specs import load_spec_sql
from blotter.plans.warehouse.model import open_warehouse
from blotter.plans.warehouse.tables import CONSTRAINTS
from blotter.sources.feeds import Feeds
from blotter.sources.scratch import snapshot
from blotter.sources.store import TableStore
from tests.made_up import ASB, report
from tests.support import assert_matches_sql, get_query_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_marts_scan_and_shuffle_each_feed_once(large, sample):
    plan = get_query_plan(open_warehouse(large, sample).full_panel())
    assert [
        plan.count(f"{name}.parquet") for name in ("metro_street", "metro_outcome")
    ] == [1, 1]
    assert re.findall(r"Exchange hashpartitioning\((crime_id|lsoa_code)", plan) == [
        "crime_id"
    ]
    assert "partial_min" in plan
    assert not re.search(
        "context_note|Window|SortMergeJoin|Cartesian|NestedLoop|Python", plan
    )


def test_trend_mart_does_not_read_outcomes(large, sample):
    assert "_outcome.parquet" not in get_query_plan(
        open_warehouse(large, sample).category_panel()
    )


def test_stored_warehouse_marts_do_not_shuffle_incidents(large, messy_warehouse):
    plan = get_query_plan(open_warehouse(large, messy_warehouse).full_panel())
    count_shuffle_key, *rule_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plan
    )
    assert (count_shuffle_key, set(rule_shuffle_keys)) == ("borough_id", {"label_kind"})
    assert "crime_id" not in plan


@pytest.mark.parametrize("job", [category_matrix, forecast_backtest])
def test_backtest_prunes_partitions_to_two_months(
    large, messy, messy_warehouse, tmp_path, job
):
    warehouse_copy = shutil.copytree(messy_warehouse, tmp_path / "warehouse")
    files = set(warehouse_copy.glob("data/**/crime_date=*/*.parquet"))
    pruned_files = {
        file
        for file in files
        if file.parent.name not in ("crime_date=201606", "crime_date=201607")
    }
    for file in pruned_files:
        file.write_text("made unreadable for the test")
    assert len(pruned_files) > 20 * len(files - pruned_files) > 0
    assert_matches_sql(
        job(large, str(warehouse_copy)), messy, load_spec_sql(job.__name__)
    )


def test_constraint_check_shuffles_only_incident_ids_and_violations(
    large, messy_warehouse
):
    store = TableStore(large, messy_warehouse)
    plan = get_query_plan(
        find_violations({name: store.read(name) for name in CONSTRAINTS}, CONSTRAINTS)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "value",
        "constraint",
    ]
    assert (
        len(
            re.findall(
                r"data/(?:dim|fact)_crime.*ReadSchema: struct<crime_id:string>", plan
            )
        )
        == 2
    )


def test_incident_lookup_pushes_down_id_filter(large, sample):
    assert (
        get_query_plan(incident_lookup(large, sample, "abc")).count(
            "EqualTo(crime_id,abc)"
        )
        == 4
    )


def test_skewed_duplicate_reports_are_numbered_across_partitions(town, monkeypatch):
    monkeypatch.setattr(incident_operators, "COPIES_PER_BLOCK", 100)
    street_df = town(
        metro_street=[report(None, crime_type=ASB)] * 20_000
    ).feeds.street()
    incidents_df = explode_incidents(get_located_incidents(case_files(street_df)))
    partition_sizes = [
        row["count"]
        for row in incidents_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == incidents_df.select("crime_id").distinct().count()
        == 20_000
    )
    assert max(partition_sizes) < 20_000 / 4


def test_merge_does_not_shuffle_stored_cases_and_materializes_result(large, messy):
    store = TableStore(large)
    feeds = Feeds(large, messy)
    timeline_df = delivery_merge(large, messy, store.folder, cutoffs=[date(2016, 7, 1)])
    assert not re.search("Exchange|Join|Window|Aggregate", get_query_plan(timeline_df))
    with store.transaction() as transaction:
        plan = get_query_plan(
            merge_cases(transaction, "timeline_cases", feeds.rows(), feeds.forces)
        )
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 3


def test_lookup_over_broadcast_limit_uses_shuffle_join_with_same_result(
    large, messy, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    detail_df = build_detail_rows(open_warehouse(large, messy), snapshot)
    assert "Broadcast" not in get_query_plan(detail_df)
    assert_matches_sql(detail_df, messy, load_spec_sql("incident_detail"))
