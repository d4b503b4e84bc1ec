"""Tests that every file of a raw table has the required columns. Files are synthetic; some are deliberately corrupt."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.sources.feeds import Feeds
from blotter.sources.schemas import SchemaError
from blotter.streaming.runner import follow_inbox

OUTCOME = {
    "crime_id": "a",
    "outcome_month": "2016-01",
    "outcome_type": "Fined",
    "delivered_on": date(2016, 2, 1),
}
BOROUGH = {"borough_id": 1, "borough_name": "Northam", "grid_id": 100}


def write_row_files(folder, table: str, rows: list[dict]) -> list:
    """Write each row to its own Parquet file in the table directory and return the paths."""
    (folder / f"{table}.parquet").mkdir()
    files = [
        folder / f"{table}.parquet" / f"delivery {i}.parquet" for i in range(len(rows))
    ]
    for file, row in zip(files, rows):
        pq.write_table(pa.Table.from_pylist([row]), file)
    return files


@pytest.mark.parametrize(
    "table, row, column",
    [
        ("city_outcome", OUTCOME, "crime_id"),
        ("city_outcome", OUTCOME, "delivered_on"),
        ("boroughs", BOROUGH, "grid_id"),
    ],
)
def test_schema_error_identifies_file_with_renamed_column(
    spark, tmp_path, table, row, column
):
    renamed_row = {
        f"{name}_new" if name == column else name: value for name, value in row.items()
    }
    write_row_files(tmp_path, table, [row, row, renamed_row, row, row])
    with pytest.raises(
        SchemaError, match=f"{table}.{column} .* is missing in .*delivery 2.parquet$"
    ):
        Feeds(spark, tmp_path).table(table)


def test_value_matching_sentinel_is_valid_and_does_not_mask_missing_column(
    spark, tmp_path
):
    sentinel_row = BOROUGH | {"grid_id": 2**63 - 1}
    files = write_row_files(
        tmp_path,
        "boroughs",
        [BOROUGH, sentinel_row, BOROUGH | {"remark": "extra"}, BOROUGH],
    )
    assert Feeds(spark, tmp_path).table("boroughs").count() == 4
    pq.write_table(
        pa.Table.from_pylist([BOROUGH]).drop_columns("borough_name"), files[2]
    )
    with pytest.raises(SchemaError, match="boroughs.borough_name"):
        Feeds(spark, tmp_path).table("boroughs")


def test_schema_validation_reads_only_footers_of_valid_files(spark, tmp_path):
    for file in write_row_files(tmp_path, "city_outcome", [OUTCOME] * 4):
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
    assert Feeds(spark, tmp_path).table("city_outcome").columns == list(OUTCOME)


def test_stream_fails_on_missing_column_and_recovers_without_data_loss(spark, tmp_path):
    def write_inbox_file(index: int, id_column: str) -> None:
        arrow_table = pa.Table.from_pylist(
            [OUTCOME | {"crime_id": str(index)}]
        ).rename_columns({"crime_id": id_column})
        pq.write_table(
            arrow_table, tmp_path / "inbox" / "city_outcome" / f"{index}.parquet"
        )

    def run_stream():
        return follow_inbox(
            spark,
            str(tmp_path),
            f"{tmp_path}/inbox",
            f"{tmp_path}/store",
            "live_outcomes",
            ["city"],
        )

    (tmp_path / "inbox" / "city_outcome").mkdir(parents=True)
    for index, id_column in enumerate(["crime_id", "id", "crime_id"]):
        write_inbox_file(index, id_column)
    with pytest.raises(
        StreamingQueryException, match="city_outcome.crime_id is missing in .*1.parquet"
    ):
        run_stream()
    write_inbox_file(1, "crime_id")
    assert sorted(row.crime_id for row in run_stream().collect()) == ["0", "1", "2"]
