"""Compute exact counts of a corpus's frequent phrases using its de Bruijn graph and one shuffle.

Each block of text is stored as a compacted graph. Its edges and piece-end corrections are hash-partitioned by first
word, so a bucket holds all the flow for every phrase that starts with one of its words. To handle skew, records with
a skewed first word are partitioned by their first two words instead, those with a skewed two-word prefix by three,
and so on. Only these skewed prefixes produce partial counts, which Spark sums in a final aggregation.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from blotter.llm.columns import sanitise_text
from blotter.llm.de_bruijn import (
    PIECE_END,
    Graph,
    count_ngrams,
    build_graphs,
    normalise,
)
from blotter.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    build_binary_array,
    chunk_batches,
    flatten_binary_array,
    run_starts,
    ship_package,
)
from blotter.sources.scratch import passing_snapshots, snapshot

UNDETERMINED_LANG = "und"

_GRAPH_ARRAYS = ("codes", "lengths", "weights", "endings")
_GRAPH_SCHEMA = pa.schema(
    [("lang", pa.string()), ("records", pa.int64()), ("probes", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("vocabulary", *_GRAPH_ARRAYS)]
)

# A packet holds one graph's records for one bucket, partitioned by their first ``depth`` words.
_PACKET_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "depth": pa.int64(),
        "bucket": pa.int64(),
        "records": pa.binary(),
        "weights": pa.binary(),
    }
)
_COUNT_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.string(),
        "n_words": pa.int64(),
        "count": pa.int64(),
    }
)

# Sample this many records per full bucket. A prefix is skewed if it fills a quarter of a bucket.
_PROBES_PER_BUCKET, _CROWDED_SHARE = 64, 0.25


@dataclass(frozen=True)
class PhraseCountConfig:
    """Counting settings: each graph covers ``block_bytes`` of text, and each bucket about ``bucket_records`` records.

    Up to ``max_crowded`` of the most frequent prefixes are broadcast so that their records can be spread across
    buckets. These settings bound task memory and do not affect the counts.
    """

    block_bytes: int = 2**21
    bucket_records: int = 2**19
    max_crowded: int = 2**22

    @property
    def probe_rate(self) -> float:
        return min(_PROBES_PER_BUCKET / self.bucket_records, 1.0)


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield single-language blocks of normalised text, splitting long texts at piece boundaries."""
    buffers: dict[str, bytearray] = defaultdict(bytearray)
    for chunk in chunk_batches(batches):
        for lang, text in zip(
            chunk["lang"].to_pylist(), chunk["text"].cast(pa.binary()).to_pylist()
        ):
            buffer = buffers[lang]
            buffer += normalise(text)
            while end := buffer.find(PIECE_END, block_bytes) + 1:
                yield lang, bytes(buffer[:end])
                del buffer[:end]
        while sum(map(len, buffers.values())) > 8 * block_bytes:
            lang = max(buffers, key=lambda name: len(buffers[name]))
            yield lang, bytes(buffers.pop(lang))
    yield from ((lang, bytes(text)) for lang, text in buffers.items())


def _build_graph_rows(
    documents: DataFrame, order: int, counting: PhraseCountConfig
) -> DataFrame:
    """Return one row per graph, with its record count as ``records`` and sampled prefix hashes as ``probes``."""

    def build_graph_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, text in _split_into_blocks(batches, counting.block_bytes):
            for graph in (
                build_graphs(text, order, counting.block_bytes) if text.strip() else ()
            ):
                records, _ = graph.records()
                is_sampled = (
                    np.random.default_rng(xxh32_intdigest(text)).random(len(records))
                    < counting.probe_rate
                )
                row = {
                    name: getattr(graph, name).astype(np.int32).tobytes()
                    for name in _GRAPH_ARRAYS
                }
                row |= {
                    "lang": lang,
                    "records": len(records),
                    "vocabulary": graph.vocabulary,
                }
                row["probes"] = np.concatenate(
                    list(graph.prefix_hashes(records[is_sampled]))
                )
                yield pa.RecordBatch.from_pylist([row], _GRAPH_SCHEMA)

    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED_LANG))
    return documents.select(
        lang.alias("lang"), sanitise_text().alias("text")
    ).mapInArrow(build_graph_batches, from_arrow_schema(_GRAPH_SCHEMA))


def _find_skewed_prefixes(graphs: DataFrame, counting: PhraseCountConfig) -> np.ndarray:
    """Return the sorted hashes of prefixes frequent enough to overload a bucket."""
    prefix_counts = (
        graphs.select(explode("probes").alias("probe")).groupBy("probe").count()
    )
    skewed_prefixes = prefix_counts.where(
        col("count") >= counting.bucket_records * counting.probe_rate * _CROWDED_SHARE
    )
    return np.sort(
        skewed_prefixes.orderBy(desc("count"))
        .limit(counting.max_crowded)
        .toArrow()["probe"]
        .to_numpy()
    )


def deal(
    graph: Graph, skewed_prefixes: np.ndarray, buckets: int, salt: int
) -> dict[str, np.ndarray | pa.Array]:
    """Partition a graph's records into packets by prefix hash, applying ``salt`` to those still skewed at full length."""
    records, weights = graph.records()
    partition_keys, depths = np.zeros((2, len(records)), np.int64)
    pending = np.arange(len(records))
    for hashes in graph.prefix_hashes(records):
        partition_keys[pending] = hashes[pending]
        depths[pending] += 1
        candidates = np.append(skewed_prefixes, 0)[
            np.searchsorted(skewed_prefixes, partition_keys[pending])
        ]
        pending = pending[candidates == partition_keys[pending]]
    partition_keys[pending] ^= salt
    depths[pending] += 1

    # Sorting groups records by packet and makes duplicates adjacent, so they can be combined before the shuffle.
    bucket_hashes = partition_keys >> 32 & 0xFFFFFFFF
    sort_order = np.argsort(
        depths << 56 | bucket_hashes << 24 | hashes >> 40 & 0xFFFFFF
    )
    distinct_starts = run_starts(*records[sort_order].T)
    weights = np.add.reduceat(weights[sort_order], distinct_starts, dtype=np.int32)
    sort_order = sort_order[distinct_starts]
    depths = depths[sort_order]
    bucket_ids = bucket_hashes[sort_order] * buckets >> 32
    packet_starts = run_starts(depths, bucket_ids)
    bounds = np.append(packet_starts, len(sort_order))
    text, offsets = graph.spell(records[sort_order])
    return {
        "depth": depths[packet_starts],
        "bucket": bucket_ids[packet_starts],
        "records": build_binary_array(text, offsets[bounds]),
        "weights": build_binary_array(weights, bounds),
    }


def count_phrases(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    counting: PhraseCountConfig = PhraseCountConfig(),
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. ASCII letters are lowercased. Phrases never cross
    ``.,;:!?`` or line breaks, words are separated by spaces and tabs, and occurrences may overlap. Each language also
    has a row for the empty phrase, which holds its total word count.

    A null ``lang`` becomes ``und``, and null or blank text has no words. Long texts are counted in full, block by
    block, even without punctuation. Duplicate rows are all counted, and empty input produces empty output. Other
    columns are ignored.
    """
    if not 2 <= max_words <= 100:
        raise ValueError("max_words must lie between 2 and 100.")
    spark = documents.sparkSession
    ship_package(spark)

    def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row
            for chunk in chunk_batches(batches, "codes")
            for row in chunk.to_pylist()
        ):
            graph = Graph(
                max_words,
                row["vocabulary"],
                *(np.frombuffer(row[name], np.int32) for name in _GRAPH_ARRAYS),
            )
            packets = deal(graph, skewed_prefixes.value, buckets, row["salt"])
            yield pa.record_batch(
                {"lang": pa.repeat(row["lang"], len(packets["depth"])), **packets},
                _PACKET_SCHEMA,
            )

    def count_bucket(packets: pa.Table) -> pa.Table:
        text, _ = flatten_binary_array(packets["records"].combine_chunks())
        weights, _ = flatten_binary_array(packets["weights"].combine_chunks(), np.int32)
        lang = packets["lang"][0]
        depth = packets["depth"][0].as_py()
        results = []
        for num_words, phrases, counts in count_ngrams(text, weights, max_words):
            indices = np.flatnonzero((counts >= min_count) | (num_words < depth))
            columns = (
                pa.repeat(lang, len(indices)),
                phrases.take(indices),
                np.full(len(indices), num_words),
                counts[indices],
            )
            results.append(pa.record_batch(list(columns), _COUNT_SCHEMA))
        return pa.Table.from_batches(results).combine_chunks()

    with passing_snapshots(spark) as materialize:
        salted = _build_graph_rows(documents, max_words, counting).withColumn(
            "salt", xxhash64(monotonically_increasing_id())
        )
        graphs = materialize(salted, **LARGE_ROW_WRITE_OPTIONS)
        max_lang_records = (
            graphs.groupBy("lang")
            .agg(F.sum("records").alias("records"))
            .agg(F.max("records"))
            .first()[0]
            or 0
        )
        buckets = max(
            math.ceil(max_lang_records / counting.bucket_records),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        skewed_prefixes = spark.sparkContext.broadcast(
            _find_skewed_prefixes(graphs, counting)
        )

        packets = graphs.drop("probes").mapInArrow(
            build_packets, from_arrow_schema(_PACKET_SCHEMA)
        )
        partial_counts = packets.groupBy("bucket", "depth", "lang").applyInArrow(
            count_bucket, from_arrow_schema(_COUNT_SCHEMA)
        )
        counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
            F.sum("count").alias("count")
        )
        return snapshot(
            counts.where((col("count") >= min_count) | (col("n_words") == 0))
        )
