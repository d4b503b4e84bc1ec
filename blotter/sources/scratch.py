"""Materialize intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.ids import (
    get_compression_options,
    compact_source_id,
    get_compacted_schema,
    restore_source_id,
)
from blotter.sources.filesystem import Location, TempFolder

# Materializes a DataFrame and returns the stored copy, valid until the context that provided the function exits.
# Keyword arguments are options for the Parquet writer.
Materializer = Callable[..., DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def _write_and_read(
    spark: SparkSession, folder: str, frame: DataFrame, **options: str
) -> DataFrame:
    path = f"{folder}/snapshot-{uuid4().hex}"
    compact_source_id(frame).write.options(
        **get_compression_options(frame.schema) | options
    ).parquet(path)
    return restore_source_id(
        spark.read.schema(get_compacted_schema(frame.schema)).parquet(path)
    )


def snapshot(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that multiple consumers avoid recomputing it.

    Unlike a cache, the copy survives executor loss, supports column pruning, and has a known size.
    """
    return _write_and_read(
        frame.sparkSession, get_checkpoint_dir(frame.sparkSession), frame
    )


@contextmanager
def passing_snapshots(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``snapshot`` function whose temporary copies are deleted when the context exits."""
    with TempFolder(Location(spark, get_checkpoint_dir(spark))) as folder:
        yield partial(_write_and_read, spark, folder.path)
