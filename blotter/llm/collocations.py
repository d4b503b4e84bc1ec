"""Collocation mining: find phrases whose parts co-occur far more often than chance at every split point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from blotter.llm.phrase_counts import PhraseCountConfig, count_phrases
from blotter.operators.joins import join_lookup

_PHRASE_KEY = ["lang", "phrase"]


def _slice_words(count: Column) -> Column:
    """Return the first ``count`` words of the phrase. A negative count takes words from the end."""
    return call_function("substring_index", col("phrase"), lit(" "), count.cast("int"))


def _drop_subsumed_phrases(candidates: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop candidates for which a single longer phrase accounts for at least ``absorb_percent`` of the occurrences.

    A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    """
    sub_len = col("n_words") - 1
    subphrases = explode(array(_slice_words(sub_len), _slice_words(-sub_len)))
    max_counts = (
        candidates.filter(sub_len > 1)
        .withColumn("phrase", subphrases)
        .groupBy(_PHRASE_KEY)
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = (
        col("longer").cast("decimal(20)") * 100
        >= col("a").cast("decimal(20)") * absorb_percent
    )
    return (
        candidates.join(max_counts, _PHRASE_KEY, "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("longer")
    )


def score_phrases(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` that is not subsumed by a longer phrase.

    A phrase occurs ``a`` times among the ``n`` words of its ``lang``. At each split point, its left and right parts
    occur ``l`` and ``r`` times, and the split scores ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The
    phrase's ``score`` is the minimum over its splits, with ties going to the earliest. A phrase is dropped if a longer
    phrase containing it has at least ``absorb_percent`` of its count.
    """

    def alias_counts(phrase_col: str, count_col: str) -> DataFrame:
        return counts.select(
            "lang", col("phrase").alias(phrase_col), col("count").alias(count_col)
        )

    candidates = _drop_subsumed_phrases(
        counts.filter("n_words > 1").withColumnRenamed("count", "a"), absorb_percent
    )
    splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), col("n_words") - 1))
    ).withColumns(
        {
            "head": _slice_words(col("cut")),
            "tail": _slice_words(col("cut") - col("n_words")),
        }
    )
    splits = join_lookup(
        splits, counts.filter("n_words = 0").selectExpr("lang", "count AS n"), "lang"
    )
    splits = splits.join(alias_counts("head", "l"), ["lang", "head"]).join(
        alias_counts("tail", "r"), ["lang", "tail"]
    )
    score = expr(
        "CAST(a AS decimal(38)) * n * 1000 div (CAST(l AS decimal(38)) * r)"
    ).alias("score")
    min_scores = splits.groupBy(*_PHRASE_KEY, "a", "n").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language with a ``rank``, by descending score and ``a``, then by byte order.

    Phrases are first ranked within hash buckets, so no single task has to rank an entire language.
    """
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for partition_cols in (["lang", pmod(xxhash64("phrase"), num_buckets)], ["lang"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= top_n
        )
    return scored.select(
        "lang", col("rank").cast("long"), *scored.drop("lang", "rank").columns
    )


def mine_collocations(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorb_percent: int = 100,
    per_language: int = 2000,
    count_config: PhraseCountConfig = PhraseCountConfig(),
) -> DataFrame:
    """Return the top collocations per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null ``lang`` becomes ``und``, and null or blank texts contribute no words. Long texts are not truncated, and
    rows are not deduplicated. Ties are broken by higher frequency, then by UTF-8 byte order. Empty input gives empty
    output. Other columns are ignored.
    """
    counts = count_phrases(documents, max_words, min_count, count_config)
    return top_phrases(score_phrases(counts, absorb_percent), per_language)
