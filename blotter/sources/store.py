"""Atomic multi-table commits to a folder-based table store.

Spark writes each table version to a new folder under ``data/``. A small JSON manifest under
``_commits/`` then records each table's folders and the batches applied so far. Readers see only
what the latest commit lists, so a failed job leaves the previous tables readable and a rerun never
duplicates rows. Files are never overwritten. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from blotter.operators.ids import (
    ID,
    SOURCE_ID,
    get_compression_options,
    compact_source_id,
    get_compacted_schema,
    rebalance,
    restore_source_id,
)
from blotter.operators.joins import join_sparse
from blotter.operators.reshape import create_empty_df, union_all
from blotter.session import small_splits
from blotter.sources.buckets import Batch, Buckets, buckets_needed
from blotter.sources.filesystem import (
    Location,
    register_temp_folder,
    remove_temp_folders,
)
from blotter.sources.flat_files import EXPORT_READ_OPTIONS, EXPORT_WRITE_OPTIONS
from blotter.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

WRITE_OPTIONS = {"parquet": {}, "csv": EXPORT_WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": EXPORT_READ_OPTIONS}

# The partition directory value that Spark uses for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableFiles:
    """A table's data folders, relative to the store, and its read metadata. A folder may be a single partition."""

    folders: Sequence[str]
    schema: dict | None = None
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    buckets: Buckets | None = None

    @classmethod
    def from_fields(cls, fields: dict) -> TableFiles:
        return cls(
            **{**fields, "buckets": fields["buckets"] and Buckets(**fields["buckets"])}
        )


@dataclass
class Commit:
    """A full snapshot of the store's state. ``draft`` holds the completed tables of an unpublished load."""

    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, dict] = field(default_factory=dict)
    draft_of: str | None = None
    draft: dict[str, TableFiles] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Commit:
        fields = json.loads(text)
        for section in ("tables", "draft"):
            fields[section] = {
                name: TableFiles.from_fields(files)
                for name, files in fields[section].items()
            }
        return cls(**fields)

    def needed_folders(self) -> set[str]:
        """Return the names of the folders under ``data/`` that this commit references."""
        tables = [*self.tables.values(), *self.draft.values()]
        return {folder.split("/")[1] for files in tables for folder in files.folders}


class TableStore:
    """A store of published tables rooted at ``folder``, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "tables")).rstrip("/")
        self._commits = Location(spark, f"{self.folder}/_commits")
        self._data = Location(spark, f"{self.folder}/data")
        self._last_seen = Commit()
        self._listed: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.latest().tables

    def latest(self) -> Commit:
        """Return the latest commit. Commit numbers are contiguous, so no directory listing is needed."""
        number, stride = self._last_seen.number, 1
        while stride:
            if (self._commits / _commit_filename(number + stride)).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._last_seen.number:
            self._last_seen = self._read_commit(number)
        return self._last_seen

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a published table. The DataFrame stays valid after later commits."""
        return self.scan(self._published(name))

    def paths(self, name: str) -> list[str]:
        """Return the folder paths of a published export or model, for consumers other than Spark SQL."""
        return [f"{self.folder}/{folder}" for folder in self._published(name).folders]

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a delivery or stream batch has already been applied to the published tables."""
        applied = self.latest().applied
        return source in applied and applied[source] >= batch_id

    def next_batch(self, source: str) -> int:
        """Return the next batch id for a delivery or stream."""
        return self.latest().applied.get(source, -1) + 1

    def superseded_paths(self) -> list[str]:
        """List folders unreferenced by the latest commit, for a retention job to expire while no writer is active."""
        referenced = self.latest().needed_folders()
        return [
            f"{self._data.path}/{name}"
            for name in self._data.children()
            if name not in referenced
        ]

    def remove_own_superseded(self) -> None:
        """Delete the ``superseded_paths`` written by this run. Must not be called while a transaction is open."""
        remove_temp_folders(
            self._data,
            among=set(self._data.children()) - self.latest().needed_folders(),
        )

    def remove_own_expired(self, keep_versions: int) -> None:
        """After a commit, delete this run's folders for the version that just left the ``keep_versions`` window."""
        min_version = self.latest().number - max(keep_versions, 0)
        if min_version > 1:
            expired, retained = (
                self._read_commit(n).needed_folders()
                for n in (min_version - 1, min_version)
            )
            remove_temp_folders(self._data, among=expired - retained)

    def new_folder(self, name: str) -> str:
        """Allocate a folder for a new table version and return its path relative to the store."""
        return f"data/{register_temp_folder(self._data, name)}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    @contextmanager
    def transaction(self, resume_key: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that publishes all its writes on exit, unless the block raises.

        Tables checkpointed by an unfinished transaction with the same ``resume_key`` are restored.
        """
        self._listed.clear()
        transaction = Transaction(self, resume_key)
        yield transaction
        transaction.publish()

    def scan(self, files: TableFiles) -> DataFrame:
        """Read a table's folders. Committed data is immutable, so the file listing is cached."""
        cache_key = repr(files)
        if cache_key not in self._listed:
            self._listed[cache_key] = self._load(
                files, StructType.fromJson(files.schema)
            )
        return self._listed[cache_key]

    def locate(self, folder: str) -> Location:
        return Location(self.spark, f"{self.folder}/{folder}")

    def write_commit(self, commit: Commit) -> None:
        """Write a commit file. Raises ``FileExistsError`` if another job has already used the commit number."""
        self._commits.create_file(
            _commit_filename(commit.number), json.dumps(asdict(commit))
        )
        self._last_seen = commit

    def _read_commit(self, number: int) -> Commit:
        return Commit.from_json((self._commits / _commit_filename(number)).read_text())

    def _published(self, name: str) -> TableFiles:
        tables = self.latest().tables
        if name not in tables:
            raise LookupError(f"No table {name!r} is published in {self.folder}.")
        return tables[name]

    def _load(self, files: TableFiles, schema: StructType) -> DataFrame:
        if not files.folders:
            return create_empty_df(self.spark, schema)
        if files.buckets:
            return files.buckets.read(self.locate(*files.folders), schema)
        paths = [f"{self.folder}/{folder}" for folder in files.folders]
        file_schema = (
            get_compacted_schema(schema) if files.file_format == "parquet" else schema
        )
        reader = (
            self.spark.read.format(files.file_format)
            .options(**READ_OPTIONS[files.file_format])
            .schema(file_schema)
        )
        if not files.partition_by:
            return restore_source_id(reader.load(paths))
        # Partition discovery supports one base path per read, and moves the partition columns to the end.
        paths_by_root = defaultdict(list)
        for path in paths:
            root, _, name = path.rpartition("/")
            paths_by_root[
                root if name.startswith(f"{files.partition_by[0]}=") else path
            ].append(path)
        df = union_all(
            reader.load(partition_paths, basePath=root)
            for root, partition_paths in paths_by_root.items()
        )
        return restore_source_id(df).select(*schema.names)


class Transaction:
    """Staged table writes, visible only to this transaction until they are published atomically."""

    def __init__(self, store: TableStore, resume_key: str | None):
        self.store = store
        self._base = store.latest()
        self._resume_key = resume_key
        self._saved = (
            dict(self._base.draft)
            if resume_key and resume_key == self._base.draft_of
            else {}
        )
        self._saving = Lock()
        self._written = dict(self._saved)
        self._applied: dict[str, int] = {}
        self._notes: dict[str, dict] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._written or name in self._base.tables

    def has_saved(self, name: str) -> bool:
        """Return whether this transaction, or the one it resumes, has checkpointed the table as complete."""
        return name in self._saved

    def files(self, name: str) -> TableFiles:
        """Return a table's file metadata, including this transaction's staged writes."""
        return self._written.get(name) or self._base.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's staged writes."""
        return self.store.scan(self.files(name))

    def read_unpublished(self, name: str, schema: StructType) -> DataFrame:
        """Read only a table's unpublished folders. ``schema`` may include extra columns written by ``split``."""
        files = self.files(name)
        published = self._base.tables[name].folders if name in self._base.tables else ()
        folders = [folder for folder in files.folders if folder not in published]
        return self.store.scan(
            replace(files, folders=folders, schema=schema.jsonValue())
        )

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table. Rows appended later are conformed to its schema."""
        self._written[name] = TableFiles(
            (), schema.jsonValue(), partition_by=partition_by
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a new table version, passing any extra ``options`` to the writer, and return the stored rows."""
        folder = self._write(name, df, partition_by, file_format, **options or {})
        self._written[name] = TableFiles(
            [folder], df.schema.jsonValue(), file_format, partition_by
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        if name not in self:
            return self.replace(name, df)
        files = self.files(name)
        conformed_df = df.to(StructType.fromJson(files.schema).toNullable())
        return self._add(
            name,
            [self._write(name, conformed_df, files.partition_by, files.file_format)],
        )

    def split(
        self,
        df: DataFrame,
        table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        append: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Route each row to the table named by ``table`` in one pass, e.g. to separate valid and quarantined rows.

        ``columns_by_table`` lists each table's columns. Tables named in ``append`` keep their existing rows.
        Returns the rows written to each table.
        """
        if ID in df.columns and any(
            SOURCE_ID in cols and ID not in cols for cols in columns_by_table.values()
        ):
            raise ValueError(
                f"A table that keeps {SOURCE_ID} must keep {ID} too, as the two are stored as one."
            )
        folder = self._write(
            next(iter(columns_by_table)),
            df.withColumn("_table", table),
            ["_table", *partition_by],
        )
        subdirs = self.store.locate(folder).children()
        table_folders = {
            unquote(d.partition("=")[2]): [f"{folder}/{d}"]
            for d in subdirs
            if d.startswith("_table=")
        }
        if not table_folders.keys() <= columns_by_table.keys():
            raise ValueError(
                f"Some rows were sent to none of the tables {', '.join(columns_by_table)}."
            )
        written_dfs = {}
        for name, cols in columns_by_table.items():
            if not (name in append and name in self):
                self.create(
                    name,
                    StructType([df.schema[column] for column in cols]),
                    partition_by,
                )
            written_dfs[name] = self._add(name, table_folders.get(name, []))
        return written_dfs

    def accumulate(
        self,
        name: str,
        data: DataFrame | Batch,
        key: Sequence[str],
        afresh: bool = False,
    ) -> DataFrame:
        """Append a batch to a table bucketed by ``key``, or replace the table if ``afresh``. Returns the stored batch.

        The stored batch can be joined to the table's existing rows on that key without shuffling either side.
        The bucket count is fixed at table creation, as the maximum of the session's shuffle partitions, the count
        the batch needs, and the count needed by the table being replaced.
        """
        batch = Batch.of(data)
        if afresh or name not in self:
            min_buckets = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
            buckets = Buckets(
                list(key),
                max(min_buckets, batch.buckets_needed, self.buckets_needed(name)),
            )
            bucketed_df = batch.deal(buckets.count)
            files = TableFiles(
                [self.store.new_folder(name)],
                bucketed_df.schema.jsonValue(),
                buckets=buckets,
            )
        else:
            files = self.files(name)
            bucketed_df = batch.deal(files.buckets.count)
        folder = self.store.locate(*files.folders)
        schema = StructType.fromJson(files.schema)
        buckets = files.buckets.add(folder, schema, bucketed_df)
        self._written[name] = replace(files, buckets=buckets)
        return buckets.read(folder, schema, first_batch=buckets.batches - 1)

    def buckets_needed(self, name: str) -> int:
        """Return the bucket count needed for a table's data, or 0 if the table does not exist."""
        folders = self.files(name).folders if name in self else ()
        return sum(buckets_needed(self.store.locate(folder)) for folder in folders)

    def revise(
        self, name: str, inserts_df: DataFrame, deletes_df: DataFrame, partition: str
    ) -> None:
        """Apply inserts and deletes by rewriting only the affected partitions (copy-on-write).

        ``deletes_df`` holds the key columns and ``partition`` column of the rows to delete; an update is a delete
        plus an insert. Both DataFrames are evaluated twice, so they should be backed by materialised data.
        """
        # Adaptive query execution coalesces each partition into a few files and splits oversized partitions.
        rebalanced_df = rebalance(inserts_df, partition)
        if name not in self:
            self.replace(name, rebalanced_df, [partition])
            return
        affected = [
            r[0]
            for r in inserts_df.select(partition)
            .union(deletes_df.select(partition))
            .distinct()
            .collect()
        ]
        if not affected:
            return
        is_affected = col(partition).isin(affected) | isnull(partition) & lit(
            None in affected
        )
        delete_keys_df = deletes_df.drop(partition)
        existing_df = self.read(name)
        retained_df = join_sparse(
            existing_df.filter(is_affected),
            delete_keys_df,
            delete_keys_df.columns,
            "left_anti",
        )
        new_folder = self._write(
            name,
            retained_df.unionByName(rebalanced_df.select(*existing_df.columns)),
            [partition],
        )

        files = self.files(name)
        replaced_partitions = {
            f"{partition}={_NULL_PARTITION if value is None else value}"
            for value in affected
        }
        existing_paths = [
            path
            for folder in files.folders
            for path in self._partitions(folder, partition)
        ]
        unchanged_paths = [
            path
            for path in existing_paths
            if path.rpartition("/")[2] not in replaced_partitions
        ]
        self._written[name] = replace(files, folders=[*unchanged_paths, new_folder])

    def reserve(self, name: str) -> str:
        """Reserve a path, published under ``name``, for an artifact with its own writer, such as a trained model."""
        folder = self.store.new_folder(name)
        self._written[name] = TableFiles([folder])
        return f"{self.store.folder}/{folder}"

    def mark_applied(self, source: str, batch_id: int = 0) -> None:
        """Mark a batch as applied, in the same commit as its rows."""
        self._applied[source] = batch_id

    def note(self, key: str, **metadata) -> None:
        """Log metrics or settings and store them in the commit under ``key``."""
        log.info("%s: %s", key, metadata)
        self._notes[key] = metadata

    def noted(self, key: str) -> dict | None:
        """Return the metadata that an earlier commit stored under ``key``, if any."""
        return self._base.notes.get(key)

    def save_progress(self, names: Sequence[str]) -> None:
        """Checkpoint these tables as complete so a restart can reuse them, without exposing them to readers."""
        with self._saving:
            self._saved.update({name: self._written[name] for name in names})
            self._commit(draft_of=self._resume_key, draft=dict(self._saved))

    def publish(self) -> None:
        """Atomically make all staged writes visible to readers."""
        draft_reset = {"draft_of": None, "draft": {}} if self._resume_key else {}
        self._commit(
            tables={**self._base.tables, **self._written},
            applied={**self._base.applied, **self._applied},
            notes={**self._base.notes, **self._notes},
            **draft_reset,
        )
        log.info(
            "Published %s in %s", ", ".join(sorted(self._written)), self.store.folder
        )

    def _commit(self, **changes) -> None:
        commit = replace(self._base, number=self._base.number + 1, **changes)
        self.store.write_commit(commit)
        self._base = commit

    def _partitions(self, folder: str, column: str) -> list[str]:
        if folder.rpartition("/")[2].startswith(f"{column}="):
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self.store.locate(folder).children()
            if name.startswith(f"{column}=")
        ]

    def _add(self, name: str, folders: Sequence[str]) -> DataFrame:
        files = self.files(name)
        if files.buckets:
            raise ValueError(f"{name} is bucketed, and grows only through accumulate.")
        self._written[name] = replace(files, folders=[*files.folders, *folders])
        return self.store.scan(replace(files, folders=folders))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options,
    ) -> str:
        folder = self.store.new_folder(name)
        if file_format == "parquet":
            df, options = (
                compact_source_id(df),
                get_compression_options(df.schema) | options,
            )
        writer = df.write.format(file_format).options(
            **WRITE_OPTIONS[file_format] | options
        )
        # Each task in a partitioned write sorts all its rows, even if the input is already grouped by partition.
        with small_splits(self.store.spark) if partition_by else nullcontext():
            writer.partitionBy(*partition_by).save(f"{self.store.folder}/{folder}")
        return folder


def _commit_filename(number: int) -> str:
    return f"{number:010d}.json"
