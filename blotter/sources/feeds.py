"""Read the raw inputs and project police force feeds onto a common schema."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from blotter.operators.reshape import create_empty_df, union_all
from blotter.session import run_concurrently
from blotter.sources.filesystem import Location
from blotter.sources.layouts import read_validated
from blotter.sources.schemas import (
    DEFAULT_FORCES,
    OUTCOME,
    STREET,
    WEATHER_TABLES,
    SchemaError,
    get_schema,
)
from blotter.sources.store import TableFiles, TableStore

# Expressions that map each feed type to the columns shared by street and outcome rows.
_COMMON_PROJECTIONS = {
    STREET: (
        "crime_id",
        "crime_month AS month_text",
        "lsoa_code",
        "crime_type",
        "last_outcome AS outcome",
    ),
    OUTCOME: (
        "crime_id",
        "outcome_month AS month_text",
        "CAST(NULL AS string) AS lsoa_code",
        "CAST(NULL AS string) AS crime_type",
        "outcome_type AS outcome",
    ),
}


def delivery_day() -> Column:
    """Return the delivery date, defaulting nulls to the Unix epoch so they sort as oldest."""
    return coalesce("delivered_on", lit(date(1970, 1, 1))).alias("delivered_on")


class Feeds:
    """Reader for the raw tables in a folder.

    A table is either ``<name>.parquet`` (a file or a folder of files) or a staging table
    published there by ``stage_feeds``.
    """

    # Extra columns that a subclass adds to its tables and that ``rows`` passes through.
    added_columns: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
    ):
        if isinstance(forces, str) or not forces:
            raise ValueError("forces must be a list of at least one force name.")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.forces = tuple(sorted(set(forces)))
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema. Raises ``SchemaError`` if the table or a column is missing.

        Files are listed only once, so every step of a job sees the same rows even if new files arrive.
        """
        if name in self._staged:
            return self._store.scan(self._staged[name])
        if name not in self._opened:
            self._opened.setdefault(
                name, read_validated(self.spark, name, self._paths(name))
            )
        return self._opened[name]

    def has_table(self, name: str) -> bool:
        return (
            name in self._staged
            or Location(self.spark, f"{self.folder}/{name}.parquet").exists()
        )

    def rows(self, kinds: Iterable[str] = (STREET, OUTCOME)) -> DataFrame:
        """Union the feeds of all forces into a common schema, leaving values unchanged.

        Columns: ``crime_id``, ``month_text``, ``lsoa_code``, ``crime_type`` (the last two null for
        outcome rows), ``outcome``, ``delivered_on``, ``force_name``, ``feed`` and ``table_name``.
        """
        return union_all(
            self.table(f"{force}_{kind}")
            .selectExpr(*_COMMON_PROJECTIONS[kind], "delivered_on", *self.added_columns)
            .withColumns(
                {
                    "force_name": lit(force),
                    "feed": lit(kind),
                    "table_name": lit(f"{force}_{kind}"),
                }
            )
            for kind in kinds
            for force in self.forces
        )

    def street(self) -> DataFrame:
        """Return the incident reports from ``rows``."""
        return self.rows([STREET])

    def outcomes(self) -> DataFrame:
        """Return the outcome records from ``rows``."""
        return self.rows([OUTCOME])

    def weather(self) -> DataFrame:
        """Union the three weather feeds, tagging each row with its ``measure``."""
        return union_all(
            self.table(name).withColumn("measure", lit(measure))
            for measure, name in WEATHER_TABLES.items()
        )

    def check_schemas(self, names: Iterable[str]) -> None:
        """Validate the tables and raise one ``SchemaError`` listing all errors, so that long jobs fail fast."""
        errors = run_concurrently(
            self.spark, [partial(self._schema_faults, name) for name in names]
        )
        if any(errors):
            raise SchemaError("; ".join(filter(None, errors)))

    def files(self, names: Iterable[str]) -> DataFrame:
        """List each ``file`` with its ``table_name`` and ``version`` (a hash of size and mtime), without reading it."""
        return union_all(
            self._listing(self._paths(name)).withColumn("table_name", lit(name))
            for name in names
        )

    def fingerprint(self, names: Iterable[str]) -> int:
        """Hash the path, size and modification time of every file to detect table changes between runs."""
        files_df = self._listing([path for name in names for path in self._paths(name)])
        return files_df.selectExpr("bit_xor(xxhash64(file, version))").first()[0] or 0

    def _listing(self, paths: list[str]) -> DataFrame:
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "input_file_name() AS file", "xxhash64(length, modificationTime) AS version"
        )

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.folder)

    @cached_property
    def _staged(self) -> dict[str, TableFiles]:
        return self._store.latest().tables

    def _paths(self, name: str) -> list[str]:
        if not self.has_table(name):
            raise SchemaError(f"{name} is missing from {self.folder}")
        folders = (
            self._staged[name].folders if name in self._staged else [f"{name}.parquet"]
        )
        return [f"{self.folder}/{folder}" for folder in folders]

    def _schema_faults(self, name: str) -> str:
        try:
            self.table(name)
        except SchemaError as error:
            return str(error)
        return ""


class FileSubsetFeeds(Feeds):
    """Feeds restricted to a subset of files, given as a mapping from table name to paths."""

    def __init__(self, feeds: Feeds, files: Mapping[str, Sequence[str]]):
        super().__init__(feeds.spark, feeds.folder, feeds.forces)
        self._files = files

    def table(self, name: str) -> DataFrame:
        if name not in self._files:
            return create_empty_df(self.spark, StructType.fromDDL(get_schema(name)))
        return read_validated(self.spark, name, self._files[name])


class OverlayFeeds(Feeds):
    """Feeds that read from an overlay folder and fall back to the base feeds for missing tables."""

    def __init__(self, feeds: Feeds, folder: str):
        super().__init__(feeds.spark, folder, feeds.forces)
        self._others = feeds

    def table(self, name: str) -> DataFrame:
        return super().table(name) if self.has_table(name) else self._others.table(name)
