"""Append-only Parquet tables, written in batches and bucketed so that joins on the bucket key avoid a shuffle."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from blotter.operators.ids import get_compression_options
from blotter.sources.filesystem import Location

_BATCH_COLUMN = "batch_no"

# Target bucket size, used to choose the bucket count when a table is rewritten.
BUCKET_BYTES = 64 * 2**20

# Sorting this many feed or incident rows takes about 150 MB of memory.
ROWS_PER_TASK = 500_000


def _get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate how many tasks or buckets are needed for each to sort its rows in memory."""
    return min(math.ceil(row_count / ROWS_PER_TASK), _get_max_buckets(spark))


def buckets_needed(folder: Location) -> int:
    """Return the bucket count for the folder's data size, capped at Spark's maximum."""
    return (
        min(
            math.ceil(folder.total_bytes() / BUCKET_BYTES),
            _get_max_buckets(folder.spark),
        )
        if folder.exists()
        else 0
    )


@dataclass(frozen=True)
class Batch:
    """A batch for a bucketed table and its required bucket count. ``deal`` builds the rows for a given bucket count."""

    deal: Callable[[int], DataFrame]
    buckets_needed: int = 0

    @classmethod
    def of(cls, rows: "DataFrame | Batch") -> "Batch":
        return rows if isinstance(rows, Batch) else cls(lambda num_buckets: rows)


@dataclass(frozen=True)
class Buckets:
    """State of a table with ``count`` buckets on ``key``. The first ``batches`` are valid, except ``failed`` ones."""

    key: Sequence[str]
    count: int
    batches: int = 0
    failed: Sequence[int] = ()

    def read(
        self, folder: Location, schema: StructType, first_batch: int = 0
    ) -> DataFrame:
        """Read the valid batches, starting at ``first_batch``."""
        batch_no = col(_BATCH_COLUMN)
        is_valid_batch = batch_no.between(
            first_batch, self.batches - 1
        ) & ~batch_no.isin(list(self.failed))
        return (
            folder.spark.table(self._declare(folder, schema))
            .filter(is_valid_batch)
            .drop(_BATCH_COLUMN)
        )

    def add(self, folder: Location, schema: StructType, rows: DataFrame) -> "Buckets":
        """Append a batch, one file per bucket, and return the updated state that includes it."""
        existing_batches = [
            int(name.partition("=")[2])
            for name in folder.children()
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        batch_no = max(self.batches, max(existing_batches, default=-1) + 1)
        batch_df = rows.repartition(self.count, *self.key).select(
            *schema.names, lit(batch_no)
        )
        batch_df.write.insertInto(self._declare(folder, schema))
        return replace(
            self,
            batches=batch_no + 1,
            failed=[*self.failed, *range(self.batches, batch_no)],
        )

    def _declare(self, folder: Location, schema: StructType) -> str:
        """Register the folder as an external table and return its name. Bucketing metadata requires the catalog."""
        spark, path = folder.spark, folder.qualified()
        table = f"blotter_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        if not spark.catalog.tableExists(table):
            folder.make_folder()
            codec = get_compression_options(schema).get("compression")
            options = f" OPTIONS (compression '{codec}')" if codec else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}, {_BATCH_COLUMN} int) USING parquet"
                f"{options} PARTITIONED BY ({_BATCH_COLUMN}) CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
                " LOCATION {path}",
                path=path,
            )
        if self.batches:
            # Another application may have added batches since this one registered the table.
            spark.catalog.recoverPartitions(table)
        return table
