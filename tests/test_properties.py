"""Property-based tests comparing the timeline to a pure Python reference on feeds with many ties and nulls."""

import re
from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from blotter.operators.incidents import (
    TIMELINE_COLUMNS,
    case_files,
    explode_incidents,
    get_located_incidents,
    revise_cases,
    with_same_force_outcome,
)
from blotter.sources.scratch import snapshot
from tests.made_up import ASB
from tests.support import assert_rows

FORCES = ("city", "metro", "river")
SCHEMA = (
    "feed string, force_name string, crime_id string, month_text string, "
    "lsoa_code string, crime_type string, outcome string, is_late boolean"
)
VALUES = (
    ["street", "outcome"],
    FORCES,
    [None, None, "", "a", "A", "b"],
    ["2016-06", "2016/06", "2015-11", "2016-13", None],
    ["N1", "N1", "n1", None],
    [ASB, ASB.upper() + " ", "Burglary", "burglary", "_", None],
    ["Fined", "FINED ", "cautioned", "", None],
    [False, True],
)
feeds = st.lists(st.tuples(*map(st.sampled_from, VALUES)), min_size=30, max_size=120)


def month(text):
    match = text and re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", text[:4] + text[-2:])
    return int(match.group()) if match else None


def normalize_text(text):
    return text and text.rstrip(" ").lower()


def nulls_last(*values):
    return [(value is None, value) for value in values]


def expected_timeline(rows):
    reports = defaultdict(list)
    outcomes = defaultdict(list)
    for row_index, (
        feed,
        force,
        crime_id,
        month_text,
        area,
        crime_type,
        label,
        _,
    ) in enumerate(rows):
        key = month(month_text)
        if feed == "outcome" and crime_id is not None:
            outcomes[force, crime_id].append(
                (nulls_last(key and -key, normalize_text(label), label), key, label)
            )
        elif feed == "street" and (
            crime_id is not None or normalize_text(crime_type) == ASB.lower()
        ):
            sort_key = nulls_last(
                force,
                key,
                area,
                normalize_text(crime_type),
                normalize_text(label),
                crime_type,
                label,
            )
            values = (crime_id, force, key, area, crime_type, label)
            reports[row_index if crime_id is None else crime_id].append(
                (sort_key, *values)
            )
    for _, crime_id, force, start, area, crime_type, first_outcome in map(
        min, reports.values()
    ):
        _, end, final_outcome = min(
            outcomes[force, crime_id], default=(None, None, None)
        )
        months_elapsed = (
            start and end and (end // 100 - start // 100) * 12 + end % 100 - start % 100
        )
        labels = [
            "None" if label is None else label
            for label in (first_outcome, final_outcome)
        ]
        if area is not None:
            yield crime_id, force, start, end, months_elapsed, area, crime_type, *labels


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
@given(rows=feeds)
def test_full_load_and_incremental_merge_match_reference(spark, rows):
    feed_df = snapshot(spark.createDataFrame(rows, SCHEMA))
    early_df, late_df = (
        case_files(feed_df.filter(condition), FORCES)
        for condition in ("NOT is_late", "is_late")
    )
    for cases_df in (case_files(feed_df, FORCES), upsert_cases(early_df, late_df)):
        timeline_df = explode_incidents(
            with_same_force_outcome(get_located_incidents(cases_df))
        )
        assert_rows(timeline_df.select(*TIMELINE_COLUMNS[1:]), expected_timeline(rows))


def upsert_cases(target_df, source_df):
    return (
        revise_cases(target_df, source_df)
        .drop("before")
        .unionByName(target_df.join(source_df, "crime_id", "left_anti"))
    )
