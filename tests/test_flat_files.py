"""Tests for CSV import. All edge-case and malformed text is synthetic."""

import csv
import random
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from blotter.operators.street_lines import STREET_FIELDS, parse_street_lines
from blotter.plans.staging.imports import stage_feeds, stage_street_csv
from blotter.sources.feeds import Feeds
from blotter.sources.flat_files import read_csv, write_csv
from blotter.sources.schemas import get_schema, warehouse_inputs
from blotter.sources.store import TableStore
from tests.made_up import DELIVERED, make_sample_tables
from tests.support import assert_rows

FRAGMENTS = [
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "é🙂",
    "NULL",
    "",
]


def write_csv_tables(folder: Path, tables, line_end="\n") -> str:
    """Write the tables as CSV with minimal quoting, simulating an external producer."""
    folder.mkdir()
    for name in (*warehouse_inputs(), "label_rules"):
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            header = [field.split()[0] for field in get_schema(name).split(",")]
            csv.writer(file, lineterminator=line_end).writerows(
                [header, *tables.get(name, [])]
            )
    return str(folder)


def split_record(line: str) -> list | None:
    """Parse a CSV line character by character and return its six fields, or None if it is malformed."""
    fields, state = [""], "start"
    for char in line.removesuffix("\r"):
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return (
        [field or None for field in fields]
        if state != "quoted" and len(fields) == 6
        else None
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        'long, "note"\r\n' * 20_000,
        *("".join(fragments) for fragments in product(FRAGMENTS, repeat=3)),
    ]
    rows = [(text, None, text) for text in texts] * 2
    schema = "first string, number bigint, last string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "texts"))
    assert_rows(
        read_csv(spark, str(tmp_path / "texts"), schema),
        [(text or None, None, text or None) for text, _, _ in rows],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_of_single_line_records_is_split_into_partitions(
    spark, tmp_path, line_end
):
    rows = [(f"A{i}", 'Vale, "north"') for i in range(2000)]
    input_dir = write_csv_tables(tmp_path / "in", {"area_lookup": rows}, line_end)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    areas_df = read_csv(
        session,
        f"{input_dir}/area_lookup.csv",
        get_schema("area_lookup"),
        line_end != "\n",
        multi_line=False,
    )
    assert areas_df.rdd.getNumPartitions() > 10
    assert_rows(areas_df, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_staged_tables_match_source_and_are_overwritten_on_rerun(
    spark, tmp_path, line_end
):
    tables = make_sample_tables(
        city_street=[
            (
                "a",
                " 2016-06 ",
                None,
                "NULL",
                "c:\\",
                'said "no",\r\nthen\nleft\r',
                DELIVERED,
            )
        ]
        * 2
    )
    input_dir = write_csv_tables(tmp_path / "in", tables, line_end)
    staging_dir = str(tmp_path / "staging")
    for _ in range(2):
        counts_df = stage_feeds(spark, input_dir, staging_dir, crlf=line_end == "\r\n")
    for name in ("city_street", "borough_pop", "label_rules", "metro_outcome"):
        assert_rows(Feeds(spark, staging_dir).table(name), tables.get(name, []))
    street_counts_df = counts_df.filter(
        "table_name = 'city_street' AND column_name IN ('crime_month', 'lsoa_code', 'delivered_on')"
    )
    assert_rows(
        street_counts_df.drop("table_name"),
        [
            ("crime_month", 2, 0, 18),
            ("lsoa_code", 2, 2, 0),
            ("delivered_on", 2, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [
        "borough_id,grid_id,borough_name\n1,2,3\n",
        "borough_id,borough_name,grid_id\nseven,Vale,1\n",
        "borough_id,borough_name,grid_id\n7,Vale\n",
    ],
    ids=["swapped header", "text for a number", "short record"],
)
def test_schema_mismatch_fails_entire_import(spark, tmp_path, text):
    input_dir = write_csv_tables(tmp_path / "in", make_sample_tables())
    Path(input_dir, "boroughs.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="boroughs.csv"):
        stage_feeds(spark, input_dir, str(tmp_path / "staging"))
    assert not TableStore(spark, tmp_path / "staging").latest().tables


def test_line_parsing_matches_strict_reference_parser(spark):
    rng = random.Random(3)
    fields = [
        "",
        "a",
        '""',
        '"a,b"',
        '"a""b"',
        '""""',
        " é\\",
        "\r",
        "\n",
        '"\n"',
    ] * 5 + ['"', 'a"', '"a"b', '"""', ","]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([5, 6, 6, 6, 6, 7])))
        for _ in range(3000)
    ]
    numbered_lines = list(enumerate(lines, start=2))
    parsed_df = parse_street_lines(
        spark.createDataFrame(numbered_lines, "line_no bigint, line_text string")
    )
    expected = [(line_no, split_record(line)) for line_no, line in numbered_lines]
    assert 500 < sum(record is None for _, record in expected) < 2500
    assert_rows(
        parsed_df.select("line_no", "status", *STREET_FIELDS),
        [
            (line_no, "ok", *record) if record else (line_no, "malformed", *[None] * 6)
            for line_no, record in expected
        ],
    )


def test_quarantined_lines_preserve_position_and_raw_text(spark, messy, tmp_path):
    stage_street_csv(spark, messy, str(tmp_path))
    lines = Feeds(spark, messy).table("street_lines").filter("line_no > 1").collect()
    assert_rows(
        TableStore(spark, tmp_path).read("quarantined_lines"),
        [line for line in lines if not split_record(line.line_text)],
    )
