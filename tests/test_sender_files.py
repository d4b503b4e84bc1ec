"""Importing files under their senders' headers. All file contents here are made up for the tests."""

from pathlib import Path

import pytest

from blotter.plans.staging.imports import import_sender_files, stage_feeds
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import (
    SchemaError,
    column_types,
    get_schema,
    warehouse_inputs,
)
from blotter.sources.sender_files import SENDER_HEADERS
from blotter.sources.store import TableStore
from tests.made_up import DELIVERED
from tests.support import assert_rows

VALID_FILES = {
    "city_outcome.csv/june.csv": 'Crime ID,Month,Outcome type,delivered_on\na,2016-06,"Fined,\ntwice",2016-08-01\n',
    "city_outcome.csv/july.csv": "\ufeffDELIVERED_ON,By,OUTCOME TYPE,MONTH,CRIME ID\r\n2016-08-01,x,,2016-07,b\r\n",
    "borough_pop.csv/sheet.csv": "bor_name,pop_2016,POP_2021,notes\nNorth Vale,5,6,estimated\n",
}
INVALID_FILES = {
    "city_outcome.csv/late + revised.csv": "Crime ID,delivered_on\nc,2016-08-01\n,2016-08-01\n",
    "city_outcome.csv/headers only.csv": "Crime ID,Outcome type,delivered_on\n",
}


def write_files(folder: Path, files: dict[str, str]) -> str:
    missing = set(warehouse_inputs(["city"])) - {
        name.partition(".")[0] for name in files
    }
    for name, text in {
        **files,
        **{f"{name}.csv": ",".join(column_types(get_schema(name))) for name in missing},
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def assert_valid_files_are_staged(feeds: Feeds) -> None:
    expected = [
        ("a", "2016-06", "Fined,\ntwice", DELIVERED),
        ("b", "2016-07", None, DELIVERED),
    ]
    assert_rows(feeds.table("city_outcome"), expected)
    assert feeds.table("borough_pop").first().asDict() == {
        "bor_name": "North Vale",
        "pop_2016": 5,
        "pop_2021": 6,
    }


def test_import_uses_per_file_headers_and_rejects_invalid_files(spark, tmp_path):
    store = TableStore(spark, tmp_path / "staged")
    stats_df = import_sender_files(
        spark,
        write_files(tmp_path / "in", VALID_FILES | INVALID_FILES),
        store.folder,
        ["city"],
    )
    assert_valid_files_are_staged(Feeds(spark, store.folder))
    assert_rows(
        store.read("rejected_files").selectExpr(
            "substring_index(file, '/', -1)", "missing_columns", "records"
        ),
        [
            ("late + revised.csv", ["outcome_month", "outcome_type"], 2),
            ("headers only.csv", ["outcome_month"], 0),
        ],
    )
    assert_rows(
        stats_df.filter("table_name = 'city_outcome'").drop("table_name"),
        [
            ("crime_id", 2, 0, 2, 2, 0),
            ("outcome_month", 2, 0, 14, 2, 2),
            ("outcome_type", 2, 1, 12, 1, 2),
            ("delivered_on", 2, 0, None, 1, 0),
        ],
    )


def test_staging_with_header_mapping_ignores_extra_columns_and_raises_on_missing(
    spark, tmp_path
):
    staging_dir = str(tmp_path / "staged")
    stage_feeds(
        spark,
        write_files(tmp_path / "sound", VALID_FILES),
        staging_dir,
        ["city"],
        headers=SENDER_HEADERS,
    )
    with pytest.raises(
        SchemaError, match="revised.csv lacks outcome_month, outcome_type"
    ):
        stage_feeds(
            spark,
            write_files(tmp_path / "faulty", INVALID_FILES),
            staging_dir,
            ["city"],
            headers=SENDER_HEADERS,
        )
    assert_valid_files_are_staged(Feeds(spark, staging_dir))
