"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences --work-dir /data/stages

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so losing an
executor recomputes only part of one stage. With a work directory, a restarted run also skips completed stages.

Documents must have ``doc_id``, ``text`` and ``source`` columns.
"""

import argparse
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from blotter import __version__
from blotter.llm import jobs
from blotter.llm.columns import unique_column_name
from blotter.llm.mixing import mix
from blotter.llm.secret_scan import redact_secrets
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.toxicity import drop_toxic
from blotter.session import get_session
from blotter.sources.feeds import Feeds
from blotter.sources.filesystem import Location, TempFolder
from blotter.sources.scratch import new_scratch_path, get_checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts get the minimum score, long texts are not truncated, and a score of exactly 0.5 is toxic.
    Duplicate rows get the same prediction. If there are no toxic training examples, all rows are kept.
    Extra columns pass through, and empty input gives empty output.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each SimHash cluster.

    Exact duplicates form one cluster, as do all null or blank texts. Long texts are not truncated. If rows tie for
    the lowest id, only one is kept. Extra columns pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, if present, for texts that changed.

    All rows are kept, including duplicates. Null texts stay null, and long texts are not truncated.
    Extra columns pass through, and empty input gives empty output.
    """
    original_col = unique_column_name(docs, "original")
    model = jobs.train_secret_forest(spark, sf_dir)
    redacted_df = redact_secrets(
        docs.withColumn(original_col, col("text")), model, path_column="source"
    )
    if "n_chars" not in docs.columns:
        return redacted_df.drop(original_col)
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, reaches its target share.

    Upsampled copies keep their id. Null and blank texts count as zero words, and long texts count in full.
    Extra columns pass through, and empty input gives empty output.
    """
    return mix(docs, jobs.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per sequence chunk.

    Duplicate rows are packed separately, and a null text yields only the end-of-document token. Long texts are split
    into as many chunks as needed. Extra columns are dropped, and empty input gives empty output.
    """
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the input files, the stages and their settings, and the library version."""
    tables = [
        name
        for name in ("documents", "labels", "secret_labels")
        if jobs.has_table(spark, sf_dir, name)
    ]
    settings = (
        [name for name, _ in STAGES],
        jobs.SHINGLE_WORDS,
        jobs.MAX_BIT_DISTANCE,
        jobs.MIX_CONFIG,
    )
    return sha256(
        f"{__version__} {Feeds(spark, sf_dir).fingerprint(tables)} {settings}".encode()
    ).hexdigest()[:32]


def _find_completed_attempt(folder: Location) -> Location | None:
    """Return a stage attempt with a ``_SUCCESS`` marker, if any, ignoring partial output from interrupted runs."""
    attempts = (folder / name for name in folder.children())
    return next(
        (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the packed chunks to a new folder, and return them.

    With a ``work_dir``, each stage before packing is checkpointed to ``<stage>/<input version>/<attempt>``, and a
    rerun on the same input files skips those stages. Otherwise, checkpoints are deleted when the run ends.

    Extra columns pass through until packing, and empty input gives empty output.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    version = _input_version(spark, sf_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "sequences")
    if Location(spark, output_dir).exists():
        raise FileExistsError(
            f"{output_dir} exists already. Name a new folder for the pieces."
        )
    with TempFolder(Location(spark, get_checkpoint_dir(spark))) as scratch:
        for name, stage in cleaning_stages:
            folder = Location(spark, work_dir or scratch.path) / name / version
            checkpoint = _find_completed_attempt(folder)
            if checkpoint is None:
                checkpoint = folder / uuid4().hex
                stage(spark, docs, sf_dir).write.parquet(checkpoint.path)
            docs = spark.read.parquet(checkpoint.path)
        last_stage(spark, docs, sf_dir).write.parquet(output_dir, compression="zstd")
    return spark.read.parquet(output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder",
        help="holds documents.parquet, labels.parquet and perhaps secret_labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's documents, so that a stopped run can be resumed",
    )
    args = parser.parse_args()
    run(get_session(), args.folder, args.output, args.work_dir)


if __name__ == "__main__":
    main()
