"""Tests that approximate aggregates match exact results within their stated error bounds."""

from collections import defaultdict
from itertools import combinations

import pytest

from blotter.plans.analysis.cases import approx_outcome_delays
from blotter.plans.quality.estimates import (
    approx_distinct_incidents,
    approx_feed_overlap,
)
from blotter.plans.specs import load_spec_sql
from blotter.sources.schemas import DEFAULT_FORCES, feed_tables
from tests.support import sql_rows


@pytest.fixture(params=["large sample", "messy", "empty"])
def folder(request, sample_data, messy, empty):
    """Return each dataset's path. The large sample's ids exceed sketch capacity, so its results are approximate."""
    return {"large sample": str(sample_data / "sf0.1"), "messy": messy, "empty": empty}[
        request.param
    ]


def feed_rows(folder):
    return [
        *sql_rows(
            folder,
            f"SELECT table_name, crime_date, crime_id FROM ({load_spec_sql('street_rows')})",
        ),
        *sql_rows(
            folder,
            f"SELECT table_name, outcome_date, crime_id FROM ({load_spec_sql('outcome_rows')})",
        ),
    ]


def test_distinct_id_counts_are_within_five_percent(spark, folder):
    ids_by_group = defaultdict(list)
    for table, month, crime_id in feed_rows(folder):
        for period in (
            ("unknown", "all")
            if month is None
            else (f"{month:06d}", f"{month // 100:04d}", "all")
        ):
            ids_by_group[table, period].append(crime_id)
    estimates = approx_distinct_incidents(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for row in estimates:
        assert row.distinct_ids == pytest.approx(
            len(set(ids_by_group[row[:2]]) - {None}), rel=0.05, abs=2
        )


def test_overlap_error_is_within_five_percent_of_union_size(spark, folder):
    ids = defaultdict(set)
    for table, _, crime_id in feed_rows(folder):
        ids[table].add(crime_id)
    estimates = approx_feed_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(feed_tables(DEFAULT_FORCES)), 2)
    )
    for left, right, union_ids, shared_ids in estimates:
        union_size = len((ids[left] | ids[right]) - {None})
        intersection_size = len((ids[left] & ids[right]) - {None})
        assert (union_ids, shared_ids) == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.05 * union_size)
        )
        assert 0 <= shared_ids <= union_ids


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    delays_by_group = defaultdict(list)
    from_clause = f"FROM ({load_spec_sql('incident_timeline')}) WHERE crime_type IS NOT NULL AND months_between >= 0"
    for force, crime_type, delay in sql_rows(
        folder, f"SELECT force_name, crime_type, months_between {from_clause}"
    ):
        delays_by_group[force, crime_type.rstrip(" ").lower()].append(delay)
    estimates = approx_outcome_delays(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in delays_by_group.items()
    )
    for row in estimates:
        values = delays_by_group[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.005
            )
