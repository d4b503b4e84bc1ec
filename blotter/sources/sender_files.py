"""Read CSV files in sender-specific layouts. Columns are resolved from each file's header, ignoring case and order."""

import csv
import io
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, input_file_name, lit, replace, url_decode
from pyspark.sql.types import StructType

from blotter.operators.reshape import create_literal_df, create_empty_df, union_all
from blotter.session import run_concurrently
from blotter.sources.filesystem import Location
from blotter.sources.flat_files import CSV_OPTIONS, read_csv_records
from blotter.sources.schemas import (
    OUTCOME,
    STREET,
    WEATHER_TABLES,
    column_types,
    get_schema,
)

# Mappings from source header to column name, keyed by table name or feed type.
Headers = Mapping[str, Mapping[str, str]]

# Headers used by the police forces, the census office and the weather service.
SENDER_HEADERS: Headers = {
    STREET: {
        "Crime ID": "crime_id",
        "Month": "crime_month",
        "LSOA code": "lsoa_code",
        "Crime type": "crime_type",
        "Last outcome category": "last_outcome",
        "Context": "context_note",
    },
    OUTCOME: {
        "Crime ID": "crime_id",
        "Month": "outcome_month",
        "Outcome type": "outcome_type",
    },
    "area_lookup": {"Codes": "lsoa_code", "names": "area_name"},
    **dict.fromkeys(
        WEATHER_TABLES.values(),
        {"year": "period_text", "Name": "grid_id", "Value": "reading"},
    ),
}

_REJECTED_FILE_SCHEMA = (
    "table_name string, file string, missing_columns array<string>, records bigint"
)
_HEADER_BYTES = 2**16


@dataclass(frozen=True)
class Layout:
    """A file's lowercased headers and line separator."""

    headers: Sequence[str]
    line_end: str

    @classmethod
    def of(cls, file: Location) -> "Layout":
        sample = file.read_start(_HEADER_BYTES).decode("utf-8-sig", errors="replace")
        headers = next(csv.reader(io.StringIO(sample, newline="")), [])
        has_crlf = sample.partition("\n")[0].endswith("\r")
        return cls(
            tuple(header.lower() for header in headers), "\r\n" if has_crlf else "\n"
        )


def get_header_mapping(table: str, headers: Headers) -> Mapping[str, str]:
    """Return the table's header mapping, falling back to the mapping for its feed type."""
    return headers.get(table, headers.get(table.rpartition("_")[2], {}))


class SenderFiles:
    """Reader for the CSV file or folder delivered for one table. Files with the same layout are read in one scan.

    An unmapped header resolves to the column of the same name, or is ignored if there is none.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        headers: Headers,
        multi_line: bool = True,
    ):
        self.spark = spark
        self.table = table
        self._multi_line = multi_line
        self._columns = {
            header.lower(): column
            for header, column in get_header_mapping(table, headers).items()
        }
        uris = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .inputFiles()
        )
        files = [Location.from_uri(spark, uri) for uri in uris]
        self._files: dict[Layout, list[str]] = defaultdict(list)
        for file, layout in zip(
            files, run_concurrently(spark, [partial(Layout.of, file) for file in files])
        ):
            self._files[layout].append(file.path)
        self.schema = get_schema(
            table, [column for layout in self._files for column in self._names(layout)]
        )

    def missing_columns(self) -> dict[str, list[str]]:
        """Return the missing columns by file, omitting files that have every column."""
        missing_by_layout = {
            layout: columns
            for layout in self._files
            if (columns := self._lacks(layout))
        }
        return {
            file: columns
            for layout, columns in missing_by_layout.items()
            for file in self._files[layout]
        }

    def accepted(self, split_above: int | None = None) -> DataFrame:
        """Read typed records from the files that have every column. A malformed record fails the read."""
        types = column_types(self.schema)
        dfs = [create_empty_df(self.spark, StructType.fromDDL(self.schema))]
        for layout in self._files:
            if not self._lacks(layout):
                names = self._names(layout)
                records_df = self._read(
                    layout,
                    [types.get(name, "string") for name in names],
                    "FAILFAST",
                    split_above,
                )
                dfs.append(
                    records_df.selectExpr(
                        *(f"_{names.index(column)} AS {column}" for column in types)
                    )
                )
        return union_all(dfs)

    def rejected(self) -> DataFrame:
        """Return each rejected ``file`` with its ``table_name``, ``missing_columns`` and number of ``records``."""
        dfs = [create_empty_df(self.spark, StructType.fromDDL(_REJECTED_FILE_SCHEMA))]
        for layout, files in self._files.items():
            if missing := self._lacks(layout):
                file = url_decode(
                    replace(input_file_name(), lit("+"), lit("%2B"))
                ).alias("file")
                records_df = self._read(layout, ["string"], "PERMISSIVE").select(
                    file, lit(1).alias("record")
                )
                counts_df = union_all(
                    [
                        records_df,
                        create_literal_df(
                            self.spark, [{"file": name} for name in files]
                        ),
                    ]
                )
                counts_df = counts_df.groupBy("file").agg(
                    count("record").alias("records")
                )
                dfs.append(
                    counts_df.withColumns(
                        {"table_name": lit(self.table), "missing_columns": lit(missing)}
                    )
                )
        return union_all(dfs)

    def _names(self, layout: Layout) -> list[str]:
        return [self._columns.get(header, header) for header in layout.headers]

    def _lacks(self, layout: Layout) -> list[str]:
        return [
            column
            for column in column_types(self.schema)
            if column not in self._names(layout)
        ]

    def _read(
        self,
        layout: Layout,
        types: Sequence[str],
        mode: str,
        split_above: int | None = None,
    ) -> DataFrame:
        overrides = {
            "lineSep": layout.line_end,
            "multiLine": self._multi_line,
            "mode": mode,
            "enforceSchema": "true",
        }
        schema = ", ".join(
            f"_{position} {data_type}" for position, data_type in enumerate(types)
        )
        return read_csv_records(
            self.spark,
            self._files[layout],
            schema,
            CSV_OPTIONS | overrides,
            split_above,
        )
