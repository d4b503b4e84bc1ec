"""Python worker utilities for shipping this package to executors and processing rows in size-bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from blotter.sources.filesystem import Location
from blotter.sources.scratch import new_scratch_path

CHUNK_BYTES = 2**20

# Parquet options for multi-megabyte rows. Small row groups bound reader memory and let readers skip unneeded rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "blotter_for_workers.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. If it runs from an archive, they already have it."""
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = Location(spark, new_scratch_path(spark, "package"))
        scratch_dir.create_file(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile((scratch_dir / _ARCHIVE_NAME).qualified())


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_ranges(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or binary array, up to ``limit`` bytes each. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` so that arrays derived from it fit in memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in row_ranges(batch[column], limit)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def flatten_binary_array(values: pa.Array, dtype="u1") -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into a NumPy array and its row offsets. The input must not contain nulls."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    flat_data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_data, (offsets - offsets[0]) // flat_data.itemsize


def build_binary_array(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array from flat data and row offsets. Inverse of ``flatten_binary_array``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        arrow_type,
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
