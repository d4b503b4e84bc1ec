"""Helpers for creating a Spark session, sizing input splits and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred generated classes, most of which are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by month. Listing a few years of partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A lookup too large to broadcast needs a shuffle join, where the busiest area's skewed partition must be split.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Sorting stored incidents takes six to eight times their on-disk size in memory.
SORTED_BYTES_PER_TASK = 32 * 2**20

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Per session: the number of active ``small_splits`` contexts and the original split size, if one was set.
_split_size_overrides: dict[SparkSession, tuple[int, str | None]] = {}
_split_size_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Any other session produces the same results."""
    conf = (
        SparkConf()
        .setAppName("blotter")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so that each task can sort its input in memory.

    Contexts may overlap across threads. The original setting is restored when the last one exits.
    """
    with _split_size_lock:
        ref_count, original_size = _split_size_overrides.get(spark) or (
            0,
            spark.conf.get(_SPLIT_SIZE_KEY, None),
        )
        if _parse_byte_size(spark.conf.get(_SPLIT_SIZE_KEY)) > SORTED_BYTES_PER_TASK:
            spark.conf.set(_SPLIT_SIZE_KEY, str(SORTED_BYTES_PER_TASK))
        _split_size_overrides[spark] = ref_count + 1, original_size
    try:
        yield
    finally:
        with _split_size_lock:
            ref_count, original_size = _split_size_overrides.pop(spark)
            if ref_count > 1:
                _split_size_overrides[spark] = ref_count - 1, original_size
            elif original_size is None:
                spark.conf.unset(_SPLIT_SIZE_KEY)
            else:
                spark.conf.set(_SPLIT_SIZE_KEY, original_size)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs do not queue behind a large one.

    Waits for all actions to finish before returning or raising. Each action inherits the caller's job group.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
