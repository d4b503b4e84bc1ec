"""Streaming file sources for incoming feeds, with exactly-once writes to a table store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.incremental.deliveries import Delivery, Merge, apply_once
from blotter.sources.feeds import Feeds
from blotter.sources.filesystem import Location
from blotter.sources.flat_files import CSV_OPTIONS
from blotter.sources.layouts import read_validated_stream
from blotter.sources.schemas import DEFAULT_FORCES, get_schema
from blotter.sources.store import TableStore
from blotter.streaming.screening import (
    FILE_METADATA_COLUMNS,
    merge_screened,
    with_file_metadata,
)

RETAINED_VERSIONS = 8


class Inbox(Feeds):
    """Feeds whose ``parquet`` or ``csv`` files land in one folder per table, such as ``<folder>/city_street/``.

    Without a trigger ``interval``, a job processes the available files and stops; with one, such as
    ``"5 minutes"``, it keeps running. ``files_per_batch`` limits the files per table in each micro-batch.

    All rows are loaded unless ``screen_files`` is set. In that case a file is skipped if all its delivery days
    duplicate loaded rows, and rejected if only some do. The delivery monitor still counts rows from all files.

    A running job deletes the files it wrote once they have been superseded for more than ``keep_versions`` batches.
    Readers must finish within that retention window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forces: Sequence[str] = DEFAULT_FORCES,
        files_per_batch: int | None = None,
        interval: str | None = None,
        file_format: str = "parquet",
        screen_files: bool = False,
        keep_versions: int = RETAINED_VERSIONS,
    ):
        super().__init__(spark, folder, forces)
        self.file_format = file_format
        self.screen_files = screen_files
        self.keep_versions = keep_versions
        self.added_columns = FILE_METADATA_COLUMNS if screen_files else ()
        # By default, Spark ignores files more than a week older than the newest file.
        self.options = {
            "maxFileAge": "36500d",
            **(CSV_OPTIONS if file_format == "csv" else {}),
        }
        if files_per_batch:
            self.options["maxFilesPerTrigger"] = str(files_per_batch)
        self.trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def table(self, name: str) -> DataFrame:
        """Read a table's files as a stream with its declared schema. A file with a missing column fails the query."""
        landing_dir = Location(self.spark, f"{self.folder}/{name}")
        landing_dir.make_folder()
        if self.file_format == "parquet":
            stream_df = read_validated_stream(
                self.spark, name, landing_dir.path, self.options
            )
        else:
            stream_df = self.spark.readStream.load(
                landing_dir.path, self.file_format, get_schema(name), **self.options
            )
        return with_file_metadata(stream_df) if self.screen_files else stream_df

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        mode: str,
        store: TableStore,
        merge: Merge,
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch into the store.

        The checkpoint is kept inside the store. A batch that Spark replays after a failure is
        detected by its batch id and skipped, so a restart neither loses nor duplicates rows.
        """
        source = f"stream {name}"
        checkpoint = Location(self.spark, f"{store.folder}/_checkpoints/{name}")
        if store.has_applied(source) and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.path} is gone, so new batches would be mistaken for applied ones."
            )
        if set(FILE_METADATA_COLUMNS) <= set(stream_df.columns):
            merge = partial(merge_screened, merge=merge, receipts=f"{name}_receipts")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not apply_once(store, Delivery(source, batch_df, batch_id), merge):
                # A skipped batch must still be evaluated, or Spark would not commit its streaming state.
                batch_df.write.format("noop").mode("append").save()
            store.remove_own_expired(self.keep_versions)

        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(**self.trigger)
        )
        return writer.option("checkpointLocation", checkpoint.path).start()
