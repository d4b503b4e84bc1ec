"""Quality rules with limits fitted per language and source, using only built-in Spark functions.

Each signal is summarised in KLL quantile sketches per language and source, and its limits are interquartile range
(IQR) fences. A sparse signal such as symbols per word has an IQR of zero, so its fence widens with the fraction of
nonzero values and their lower quartile. Limits for a small group are shrunk towards those of its language, and limits
for a small language towards those of the corpus. A document fails a rule if it falls outside the limits by more than
sampling error explains.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from blotter.llm.columns import (
    WORD_PATTERN,
    document_id,
    let,
    extract_matches,
    sanitise_text,
)
from blotter.operators.joins import join_lookup
from blotter.sources.filesystem import Location
from blotter.sources.scratch import new_scratch_path, passing_snapshots, snapshot

SYMBOL_PATTERN = "[#*$%&|<>]"

# Pre-aggregate a language's per-source sketches in this many salt buckets, so that no single task merges them all.
_MERGE_BUCKETS = 64


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. One event adds ``clump`` to the numerator, e.g. six words for a repeated trigram."""

    name: str
    numerator: str
    denominator: str
    clump: int = 1
    has_lower_limit: bool = False

    def sketched(self) -> dict[str, Column]:
        """Return the input columns for the signal's two sketches: all values, and nonzero values only."""
        value = try_divide(self.numerator, self.denominator)
        return {self.name: value, f"{self.name}_if_any": when(value > 0, value)}


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", has_lower_limit=True),
    Signal("symbols_per_word", "n_symbols", "n_words"),
    Signal("capital_share", "n_capitals", "word_chars"),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines"),
    Signal("repeated_word_share", "n_repeat_words", "n_words", clump=6),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    Limits lie ``fence`` adjusted IQRs beyond the quartiles, with a tolerance of ``leeway`` standard errors.
    A group's own limits are weighted by its document count, reaching full weight at ``full_group`` documents.
    Two base rules apply to all groups: at least ``min_words`` words, at most ``max_repeat_percent`` of them repeated.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    leeway: float = 3.0
    full_group: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50
    sketch_size: int = 8192

    def sketched(self) -> dict[str, Column]:
        return {
            name: value
            for signal in self.signals
            for name, value in signal.sketched().items()
        }


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items whose key occurs more than once."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with a hash in the high 32 bits and the position in the low 32 bits.
    Only the few with matching hashes are then compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start), get(words, start + 1), get(words, start + 2)]

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed_keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
    )
    candidates = transform(
        _filter_duplicated_items(packed_keys, lambda key: shiftright(key, 32)),
        unpack_trigram,
    )
    repeats = _filter_duplicated_items(
        candidates, lambda candidate: candidate["window"]
    )
    positions = flatten(
        transform(
            repeats, lambda repeat: sequence(repeat["start"], repeat["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used to compute the signals. Line counts exclude lines without a word."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(word_lines, lambda lines: build_counts(words, lines)),
    )


def compute_text_metrics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Select ``passthrough_col``, the text counts, and the grouping columns ``lang`` and ``source``."""
    group_cols = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    return documents.select(
        passthrough_col, inline(array(text_counts(sanitise_text()))), *group_cols
    )


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build one row of sketches per language and source, over all documents with at least one word.

    The result can be persisted and unioned with later batches before it is passed to ``fit_limits``.
    """
    sketches = (
        kll_sketch_agg_double(col, rules.sketch_size).alias(name)
        for name, col in rules.sketched().items()
    )
    return (
        metrics_df.filter(F.col("n_words") > 0)
        .groupBy("lang", "source")
        .agg(F.count("*").alias("rows"), *sketches)
    )


def _merge_sketches(
    sketches_df: DataFrame, rules: QualityRules, *keys: str
) -> DataFrame:
    merge_exprs = (
        kll_merge_agg_double(name, rules.sketch_size).alias(name)
        for name in rules.sketched()
    )
    return sketches_df.groupBy(*keys).agg(F.sum("rows").alias("rows"), *merge_exprs)


def _outlier_limits(signal: Signal, rules: QualityRules) -> Column:
    """Compute a signal's ``low`` and ``high`` limits from a group's own sketches."""
    full_sketch, nonzero_sketch = signal.sketched()
    nonzero_count = kll_sketch_get_n_double(nonzero_sketch)
    nonzero_q1 = when(
        nonzero_count > 0, kll_sketch_get_quantile_double(nonzero_sketch, lit(0.25))
    ).otherwise(0.0)

    def compute_fences(quartiles: Column) -> Column:
        q1, q3 = quartiles[0], quartiles[1]
        margin = rules.fence * (
            q3 - q1 + nonzero_count / F.col("rows") * (nonzero_q1 - q1)
        )
        low = q1 - margin if signal.has_lower_limit else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high"))

    return let(
        kll_sketch_get_quantile_double(full_sketch, lit([0.25, 0.75])), compute_fences
    ).alias(signal.name)


def fit_limits(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the row count (``rows``) and per-signal ``limits`` for each ``group`` of language and source."""
    parent_key = F.slice("group", 1, size("group") - 1)
    levels = [
        _merge_sketches(
            sketches_df.withColumn("group", array("lang", "source")), rules, "group"
        )
    ]
    for _ in ("languages", "corpus"):
        salted_df = levels[-1].withColumns(
            {"share": pmod(xxhash64("group"), _MERGE_BUCKETS), "group": parent_key}
        )
        levels.append(
            _merge_sketches(
                _merge_sketches(salted_df, rules, "group", "share"), rules, "group"
            )
        )

    def shrink_to_parent(signal: Signal) -> Column:
        child = F.col("limits")[signal.name]
        parent = F.col("wider")[signal.name]
        weight = least(F.col("rows") / rules.full_group, lit(1.0))
        bounds = (
            (weight * child[bound] + (1 - weight) * parent[bound]).alias(bound)
            for bound in ("low", "high")
        )
        return struct(*bounds).alias(signal.name)

    fences = struct(
        *(_outlier_limits(signal, rules) for signal in rules.signals)
    ).alias("limits")
    limits_df, *child_levels = (
        level_df.select("group", "rows", fences) for level_df in reversed(levels)
    )
    for level_df in child_levels:
        parent_df = limits_df.selectExpr("group AS parent", "limits AS wider")
        joined_df = level_df.withColumn("parent", parent_key).join(parent_df, "parent")
        limits_df = joined_df.select(
            "group",
            "rows",
            struct(*map(shrink_to_parent, rules.signals)).alias("limits"),
        )
    return limits_df


def apply_limits(
    metrics_df: DataFrame, limits_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules``. Only the base rules apply to groups without limits."""

    def flag_violation(signal: Signal) -> Column:
        limit = F.col("limits")[signal.name]
        count = F.col(signal.numerator)
        tolerance = rules.leeway * sqrt(signal.clump * count)
        lower, upper = (
            try_divide(bound, signal.denominator)
            for bound in (count - tolerance, count + tolerance)
        )
        return when((lower > limit["high"]) | (upper < limit["low"]), signal.name)

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    failed_rules = array_compact(array(*map(flag_violation, rules.signals)))
    return join_lookup(
        metrics_df.withColumn("group", array("lang", "source")),
        limits_df,
        "group",
        "left",
    ).select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    limits_dir: str | None = None,
) -> DataFrame:
    """Fit limits on all documents and return each one's ``doc_id``, counts and rule results. Text is scanned once.

    The limits are written to the new directory ``limits_dir``, or read from it if an earlier run completed the write.
    This makes reruns reproducible, since sketches are randomised for groups with more than ``sketch_size`` documents.

    Null or blank text has counts of 0 and fails the base rules. Long texts are not truncated. A null language or
    source forms its own group. Limits are inclusive. Each input row yields one output row, even if its ``doc_id`` is
    null or duplicated; empty input yields empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    metrics_df = snapshot(compute_text_metrics(documents, document_id()))
    path = limits_dir or new_scratch_path(spark, "limits")
    if not (Location(spark, path) / "_SUCCESS").exists():
        with passing_snapshots(spark) as materialize:
            fit_limits(
                materialize(sketch_signals(metrics_df, rules)), rules
            ).write.parquet(path)
    return apply_limits(metrics_df, spark.read.parquet(path), rules)


def filter_by_quality(
    documents: DataFrame, limits_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the base rules and the given limits, preserving all columns."""
    evaluated_df = apply_limits(
        compute_text_metrics(documents, struct("*").alias("document")), limits_df, rules
    )
    return evaluated_df.filter("kept").select("document.*")
