"""Sample a mix of possibly overlapping sources to match target weights.

Word counts are aggregated by *pattern*, the set of sources a document belongs to, and a min-cost flow determines how
many words each pattern contributes to each source. A pattern's documents are logically concatenated in order of a
seeded hash, the *draw*, repeated once per epoch, and split into one interval per source. Interval boundaries are
computed from histograms of the draws, so documents are never sorted or shuffled, regardless of source size.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    col,
    inline,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from blotter.llm.columns import WORD_PATTERN, document_id, sanitise_text
from blotter.llm.flow import min_cost_max_flow, allocate_quotas
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot

_DRAW_BITS, _BIN_BITS = 62, 12
_INTERVAL_SCHEMA = pa.schema(
    {"pattern": pa.string(), "source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(("source_size", "epochs", "first_word", "last_word"), pa.int64())
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, with at most ``max_epochs`` copies per document.

    ``weights`` maps sources to weights, and unlisted sources default to 0. If it is a sequence, the weights are
    assigned cyclically to the sources in code point order, nulls last. ``source_column`` holds one source or an
    array of sources. The flow is solved on the driver, so exceeding ``max_patterns`` patterns raises an error.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    source_column: str = "source"
    seed: int = 0
    max_patterns: int = 100_000

    def weights_of(self, sources) -> dict[str | None, float]:
        if isinstance(self.weights, Mapping):
            return {source: self.weights.get(source, 0) for source in sources}
        return dict(
            zip(
                sorted(sources, key=lambda source: (source is None, source)),
                cycle(self.weights),
            )
        )


def _build_sampling_frame(
    documents: DataFrame, config: MixConfig, passthrough_col: Column
) -> DataFrame:
    """Select ``passthrough_col`` along with each document's ``size`` in words, ``pattern`` and ``draw``."""
    sources = col(config.source_column)
    if isinstance(documents.select(sources).schema[0].dataType, ArrayType):
        distinct_sources = array_sort(array_distinct(sources.cast("array<string>")))
        sources = when(F.size(sources) > 0, distinct_sources).otherwise(
            array(lit(None))
        )
    else:
        sources = array(sources.cast("string"))
    draw = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    size = regexp_count(sanitise_text(), lit(WORD_PATTERN)).cast("long")
    return documents.select(
        passthrough_col,
        size.alias("size"),
        to_json(sources).alias("pattern"),
        draw.alias("draw"),
    )


def _stretches(sampling_frame: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the interval for each pattern and source: ``first_word`` to ``last_word``, wrapping ``epochs`` times."""
    totals = (
        sampling_frame.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(config.max_patterns + 1)
    )
    if len(totals) > config.max_patterns:
        raise ValueError(
            f"There are more than {config.max_patterns} sets of sources. Group them, or allow more."
        )
    pattern_keys = {tuple(json.loads(key)): key for key, _ in totals}
    pattern_sizes = dict(zip(pattern_keys, (size for _, size in totals)))
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    limits = {source: config.max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_quotas(
        config.budget * sum(pattern_sizes.values()),
        config.weights_of(source_sizes),
        limits,
    )
    flows = min_cost_max_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )

    rows = []
    for pattern, size in pattern_sizes.items():
        start = 0
        for source in pattern:
            epochs, end = divmod(start + flows[source][pattern], max(size, 1))
            values = (
                pattern_keys[pattern],
                source,
                targets[source],
                source_sizes[source],
                epochs,
                start,
                end,
            )
            rows.append(dict(zip(_INTERVAL_SCHEMA.names, values)))
            start = end
    return sampling_frame.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _INTERVAL_SCHEMA)
    )


def _find_draw_thresholds(
    boundaries: DataFrame, sampling_frame: DataFrame, materialize: Materializer
) -> DataFrame:
    """For each ``pattern`` and ``word`` offset, find the ``draw`` from which documents lie mostly after that offset."""

    def sum_preceding_words(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    binned = sampling_frame.withColumn(
        "bin", shiftright("draw", _DRAW_BITS - _BIN_BITS)
    )
    bins = binned.groupBy("pattern", "bin").agg(F.sum("size").alias("size"))
    bins = bins.withColumn("before", sum_preceding_words(["pattern"], "bin")).join(
        boundaries, "pattern"
    )
    boundary_bins = materialize(
        bins.filter(col("word").between(col("before") + 1, col("before") + col("size")))
    )

    boundary_rows = join_lookup(binned, boundary_bins.drop("size"), ["pattern", "bin"])
    draws = boundary_rows.groupBy("pattern", "word", "bin", "before", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        col("before")
        + sum_preceding_words(["pattern", "word"], "draw")
        + col("size") / 2
    )
    bin_end = shiftleft(col("bin") + 1, _DRAW_BITS - _BIN_BITS)
    candidates = draws.withColumn(
        "draw", when(midpoint >= col("word"), col("draw")).otherwise(bin_end)
    )
    return candidates.groupBy("pattern", "word").agg(F.min("draw").alias("draw"))


def _build_sampling_plan(sampling_frame: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling intervals with both boundaries converted to draw thresholds."""
    plan = _stretches(sampling_frame, config)
    with passing_snapshots(sampling_frame.sparkSession) as materialize:
        thresholds = materialize(
            _find_draw_thresholds(
                plan.select("pattern", col("last_word").alias("word")).distinct(),
                sampling_frame,
                materialize,
            )
        )
        for bound in ("first", "last"):
            plan = plan.join(
                thresholds.toDF("pattern", f"{bound}_word", f"{bound}_draw"),
                ["pattern", f"{bound}_word"],
                "left",
            )
        return snapshot(plan.fillna(0, ["first_draw", "last_draw"]).repartition(1))


def _with_copy_counts(sampling_frame: DataFrame, plan: DataFrame) -> DataFrame:
    def is_below(threshold_col: str) -> Column:
        return (col("draw") < col(threshold_col)).cast("long")

    copies = col("epochs") + is_below("last_draw") - is_below("first_draw")
    return join_lookup(sampling_frame, plan, "pattern").withColumn("copies", copies)


def allocate(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to sample for each of its sources.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, the words ``taken``, the ``source`` and
    the number of ``copies``. Documents are sampled whole, so each interval boundary is off by at most half a document.
    Overlapping sources share each document's epoch limit and may fall short of their targets. Results are deterministic.

    Null or blank text has size 0, and long texts are not truncated. A null source or an empty source array is treated
    as the null source. Rows with the same id and text are sampled together. Every row is returned, even with a null
    ``doc_id`` or zero copies. Empty input produces empty output. Other columns are ignored.
    """
    sampling_frame = snapshot(_build_sampling_frame(documents, config, document_id()))
    sampled_words = (col("copies") * col("size")).alias("taken")
    allocations = _with_copy_counts(
        sampling_frame, _build_sampling_plan(sampling_frame, config)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus by repeating each row, with all its columns, as many times as ``allocate`` specifies."""
    with passing_snapshots(documents.sparkSession) as materialize:
        plan = _build_sampling_plan(
            materialize(_build_sampling_frame(documents, config, document_id())), config
        )
    allocations = _with_copy_counts(
        _build_sampling_frame(documents, config, struct("*").alias("document")), plan
    )
    return allocations.select(
        inline(array_repeat("document", col("copies").cast("int")))
    )
