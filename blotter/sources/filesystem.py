"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop client."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Uniquely named temporary folders registered by this run. Cleanup never deletes any other path.
_OWNED_TEMP_FOLDERS: set[str] = set()


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which is stable across sessions."""
        return self._system.makeQualified(self._path).toString()

    def file_bytes(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def total_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def version(self) -> tuple[int, int]:
        """Return the file's size and modification time, at least one of which changes on rewrite."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def read_start(self, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of the file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this folder. Fails if it already exists."""
        temp_file = self / f".{name}.{uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(target)


class TempFolder(Location):
    """A uniquely named temporary folder, created on context entry and deleted on exit."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"scratch-{uuid4().hex}").path)

    def __enter__(self) -> TempFolder:
        self.make_folder()
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._path, True)


def register_temp_folder(parent: Location, prefix: str) -> str:
    """Return a unique folder name and register it as owned by this run, so it can be deleted later."""
    name = f"{prefix}-{uuid4().hex}"
    _OWNED_TEMP_FOLDERS.add(f"{parent.qualified()}/{name}")
    return name


def remove_temp_folders(parent: Location, among: Iterable[str]) -> None:
    """Delete the folders under ``parent`` that are named in ``among``, but only those registered by this run."""
    parent_path = parent.qualified()
    for path in _OWNED_TEMP_FOLDERS & {f"{parent_path}/{name}" for name in among}:
        temp_folder = Location(parent.spark, path)
        temp_folder._system.delete(temp_folder._path, True)
        _OWNED_TEMP_FOLDERS.remove(path)
