"""Store a corpus as a single token stream in Re-Pair compressed shards that support random access.

A token folder contains two Parquet tables:

``shards``  one row per shard of whole documents: their ids and lengths, and the grammar's rules, expansion
            lengths and compressed sequence. ``part`` is the id of the range partition written by one task, and
            ``offset`` is the shard's token offset within that partition.
``parts``   the start offset of each partition in the stream. Written last, so it also serves as a completion marker.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.columns import select_id_and_text
from blotter.llm.grammar import Grammar, compress
from blotter.llm.tokenizing import ID_TYPE, EncodedRows, make_row_encoder
from blotter.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    build_binary_array,
    lengths_to_offsets,
    ship_package,
)
from blotter.operators.joins import join_lookup

_GRAMMAR_ARRAYS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "part",
            "offset",
            "n_tokens",
            "first_doc_id",
            "last_doc_id",
            "alphabet",
        )
    ]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_tokens")]
    + [(name, pa.binary()) for name in _GRAMMAR_ARRAYS]
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema({"start": pa.int64(), "ids": pa.binary()})


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (all first bytes, then all second bytes, etc.) so the high bytes compress well."""
    return (
        values.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.tobytes()
    )


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(ID_TYPE.itemsize, -1)
    return np.stack(planes, axis=1).view(ID_TYPE).ravel().astype(np.int64)


def _split_into_shards(rows: EncodedRows, shard_tokens: int) -> Iterator[list]:
    shard, size = [], 0
    for doc_id, ids in rows:
        if shard and size + len(ids) > shard_tokens:
            yield shard
            shard, size = [], 0
        shard.append((doc_id, ids))
        size += len(ids)
    if shard:
        yield shard


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**19,
    min_count: int = 4,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder, sorted by ``doc_id``.

    Each shard contains whole documents totalling at most ``shard_tokens`` tokens. A longer document gets its own shard
    and is compressed in windows of that size. A pair becomes a rule if it occurs at least ``min_count`` times in a
    window. Ties between pairs are broken deterministically and never affect the decoded ids.

    Null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first. Rows with duplicate ids are all
    kept, ordered by text hash. Empty input produces an empty but readable folder. Other columns are ignored.
    """
    spark = documents.sparkSession
    encode_rows = make_row_encoder(spark, tokenizer_file, end_id)

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _split_into_shards(encode_rows(batches), shard_tokens):
            doc_ids, ids = zip(*shard)
            grammar = compress(np.concatenate(ids), min_count, shard_tokens)
            row = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": sum(map(len, ids)),
                "first_doc_id": next(
                    (doc_id for doc_id in doc_ids if doc_id is not None), None
                ),
                "last_doc_id": doc_ids[-1],
                "alphabet": grammar.alphabet,
                "doc_ids": doc_ids,
                "doc_tokens": list(map(len, ids)),
                **{
                    name: _to_byte_planes(getattr(grammar, name))
                    for name in _GRAMMAR_ARRAYS
                },
            }
            offset += row["n_tokens"]
            yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_documents.mapInArrow(
        compress_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    shards.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/shards")

    # The unpartitioned window is safe because it has only one row per task of the write above.
    partition_sizes = (
        _read_shards(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    partition_sizes.select("part", start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{folder}/shards"
    )


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part long, part_start long").parquet(f"{folder}/parts")


def _deserialise_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, int, Grammar]]:
    """Yield each shard row with its offset in the token stream and its deserialised grammar."""
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            arrays = (_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS)
            yield shard, shard["part_start"] + shard["offset"], Grammar(
                shard["alphabet"], *arrays
            )


def read_documents(
    spark: SparkSession, folder: str, between: Sequence[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    ``between`` is an optional inclusive ``doc_id`` range. Only overlapping shards are read, and only matching
    documents are decompressed.
    """
    ship_package(spark)
    shards = _read_shards(spark, folder)
    if between:
        shards = shards.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def is_in_range(doc_id: int | None) -> bool:
        return not between or doc_id is not None and between[0] <= doc_id <= between[1]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_start, grammar in _deserialise_grammars(batches):
            if selected := [
                i for i, doc_id in enumerate(shard["doc_ids"]) if is_in_range(doc_id)
            ]:
                offsets = lengths_to_offsets(shard["doc_tokens"])[
                    selected[0] : selected[-1] + 2
                ]
                ids = build_binary_array(
                    grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                doc_ids = shard["doc_ids"][selected[0] : selected[-1] + 1]
                yield pa.record_batch(
                    [doc_ids, shard_start + offsets[:-1], np.diff(offsets), ids],
                    _DOCUMENT_SCHEMA,
                )

    return join_lookup(shards, _read_parts(spark, folder), "part").mapInArrow(
        decode, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token ids in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""
    ship_package(spark)
    parts = _read_parts(spark, folder)
    first, last = parts.agg(
        *(F.max(when(col("part_start") <= pos, col("part"))) for pos in (start, stop))
    ).first()
    shards = join_lookup(
        _read_shards(spark, folder).filter(col("part").between(first or 0, last)),
        parts,
        "part",
    )
    position = col("part_start") + col("offset")
    overlapping = shards.filter(
        greatest(position, lit(start)) < least(position + col("n_tokens"), lit(stop))
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_start, grammar in _deserialise_grammars(batches):
            ids = grammar.expand(
                max(start - shard_start, 0), min(stop - shard_start, len(grammar))
            )
            yield pa.record_batch(
                [[max(start, shard_start)], [ids.tobytes()]], _SPAN_SCHEMA
            )

    return overlapping.mapInArrow(decode, from_arrow_schema(_SPAN_SCHEMA))
