"""Detect toxic passages and score documents by how unlikely those passages would be in clean text.

Each word is scored by its log-odds of toxicity, which is slightly negative for ordinary words. A passage is a maximal
scoring segment. In clean text of ``n`` words, the top score follows an extreme-value distribution (Karlin and Altschul,
1990): ``rate * n * exp(-decay * score)`` passages are expected to reach a score. This gives each passage a p-value.
A document's evidence is based on the sum of its passages' negative log p-values, and logistic regression maps it to
a score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    percentile_approx,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.columns import (
    document_id,
    select_id_and_text,
    let,
    unique_column_name,
    sanitise_text,
)
from blotter.llm.lexicon import Lexicon, LexiconConfig, fit_lexicon
from blotter.llm.segments import maximal_segments
from blotter.llm.words import split_tokens
from blotter.llm.workers import (
    chunk_batches,
    flatten_binary_array,
    row_ranges,
    ship_package,
)
from blotter.sources.scratch import Materializer, passing_snapshots

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)})
_MINHASHES_PER_EXAMPLE = 8
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    log_rate: float = 0.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return the negative log-probability that clean text of this length has a passage scoring at least as high."""
        log_expected = self.log_rate + log(n_words) - self.decay * log_odds
        return let(
            log_expected, lambda x: when(x < -20, -x).otherwise(-log(-expm1(-exp(x))))
        )

    def evidence(self, scan: Column) -> Column:
        neg_log_p_values = transform(
            scan["segments"],
            lambda segment: self.surprise(segment["log_odds"], scan["n_words"]),
        )
        return log1p(aggregate(neg_log_p_values, lit(0.0), lambda acc, x: acc + x))

    def score(self, scan: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * self.evidence(scan)))


def scan_texts(
    texts: pa.Array, lexicon: Lexicon, training_labels: pa.Array | None = None
) -> pa.Array:
    """Return the word count and maximal segments of each text, with positions in code points.

    Pass ``training_labels`` for texts the lexicon was trained on to get leave-one-out scores.
    """
    tokens = split_tokens(texts, with_marks=False)
    if training_labels is None:
        scores = lexicon.scores(tokens)
    else:
        is_toxic = training_labels.to_numpy(zero_copy_only=False)[tokens.text_numbers()]
        scores = np.where(
            is_toxic,
            lexicon.scores(tokens, "without_toxic"),
            lexicon.scores(tokens, "without_clean"),
        )
    data, offsets = flatten_binary_array(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def count_code_points(start: int, end: int) -> int:
        return (
            end
            - start
            - int(np.diff(np.searchsorted(continuation_offsets, (start, end)))[0])
        )

    def find_segments(row: int) -> Iterator[tuple[int, int, float]]:
        token_offset = tokens.rows[row]
        row_scores = scores[token_offset : tokens.rows[row + 1]]
        positive_indices = np.flatnonzero(row_scores > 0)
        if len(positive_indices):
            prefix_sums = np.cumsum(row_scores)[positive_indices]
            for segment in maximal_segments(
                zip(
                    positive_indices.tolist(),
                    (prefix_sums - row_scores[positive_indices]).tolist(),
                    prefix_sums.tolist(),
                )
            ):
                start = tokens.byte_starts[token_offset + segment.first]
                end = tokens.byte_ends[token_offset + segment.last]
                yield count_code_points(offsets[row], start), count_code_points(
                    start, end
                ), segment.after - segment.before

    return pa.array(
        [
            (n_words, list(find_segments(row)))
            for row, n_words in enumerate(np.diff(tokens.rows).tolist())
        ],
        _SCAN_TYPE,
    )


def _with_scan(
    df: DataFrame, output_column: str, lexicon: Lexicon, *label_columns: str
) -> DataFrame:
    ship_package(df.sparkSession)
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    def scan(texts: pa.Array, *label_arrays: pa.Array) -> pa.Array:
        chunks = [
            scan_texts(
                texts[row_slice],
                broadcast_lexicon.value,
                *(labels[row_slice] for labels in label_arrays),
            )
            for row_slice in row_ranges(texts)
        ]
        return pa.concat_arrays([pa.array([], _SCAN_TYPE), *chunks])

    # Mark the UDF nondeterministic so Spark evaluates it once per row instead of inlining it into downstream filters.
    scan_udf = arrow_udf(scan, from_arrow_type(_SCAN_TYPE)).asNondeterministic()
    return df.withColumn(output_column, scan_udf(sanitise_text(), *label_columns))


def _add_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``marks``, the bottom-k MinHash signature of each text's word trigrams. Near-duplicates share most hashes."""
    for chunk in chunk_batches(batches):
        tokens = split_tokens(chunk["text"], with_marks=False)
        hashes = tokens.hashes().view(np.int64)
        signatures = []
        for start, end in zip(tokens.rows, tokens.rows[1:]):
            padded = np.concatenate([[0], hashes[start:end], [0]])
            signatures.append(
                np.sort(padded[:-2] + 3 * padded[1:-1] + 5 * padded[2:])[
                    :_MINHASHES_PER_EXAMPLE
                ]
            )
        yield chunk.append_column("marks", pa.array(signatures, pa.list_(pa.int64())))


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    materialize: Materializer,
) -> DataFrame:
    """Join texts to labels and drop near-duplicates, which would make a repeated text's ordinary words look toxic."""
    labels_df = labels.select(
        document_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_df = select_id_and_text(documents).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    labelled_df = labelled_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("toxic").alias("toxic")
    )
    signatures_df = materialize(
        labelled_df.mapInArrow(
            _add_minhashes, "doc_id long, text string, toxic boolean, marks array<long>"
        )
    )

    minhashes_df = signatures_df.select(
        "doc_id", "toxic", size("marks").alias("size"), explode("marks").alias("mark")
    )
    hash_owners_df = minhashes_df.groupBy("toxic", "mark").agg(
        F.min(struct("doc_id", "size")).alias("owner")
    )
    hash_counts_df = hash_owners_df.groupBy("owner.doc_id", "owner.size").count()
    return signatures_df.join(
        broadcast(materialize(hash_counts_df.filter(2 * col("count") > col("size")))),
        "doc_id",
        "left_semi",
    )


def _fit_extreme_value_params(scans_df: DataFrame) -> dict[str, float]:
    """Estimate the null distribution's rate and decay from the top-scoring half of the segments in clean examples."""
    clean_df = scans_df.filter("not toxic")
    scores_df = clean_df.select(explode("scan.segments.log_odds").alias("score"))
    threshold = scores_df.agg(percentile_approx("score", 0.5)).first()[0] or 0.0
    tail_count, tail_sum = (
        scores_df.filter(col("score") >= threshold)
        .agg(count("*"), F.sum("score"))
        .first()
    )
    total_words = clean_df.agg(F.sum("scan.n_words")).first()[0] or 1
    # True log-odds have a decay of 1. Adding this prior as pseudo-counts keeps the fit from diverging on tied scores.
    prior_weight = 1 + math.sqrt(tail_count)
    decay = (tail_count + prior_weight) / (
        (tail_sum or 0) - tail_count * threshold + prior_weight
    )
    return {
        "decay": decay,
        "log_rate": math.log((tail_count + 1) / total_words) + decay * threshold,
    }


def _fit_logistic_regression(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> dict[str, float]:
    """Fit a logistic regression on the evidence, with a small L2 penalty so it converges on separable classes."""
    if not is_toxic.any():
        return {"slope": 0.0, "intercept": -math.inf}
    features = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + _RIDGE_PENALTY * weights
        ).clip(-2, 2)
    return {"slope": max(float(weights[0]), 0.0), "intercept": float(weights[1])}


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: LexiconConfig = LexiconConfig(),
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` labels by id hash, which bounds the amount of data broadcast and collected.
    The extreme-value distribution and logistic regression are fitted to leave-one-out scores, so they generalise to
    unseen documents.

    Null and unmatched labels are ignored, and conflicting labels resolve to toxic. For duplicate ids, the
    lexicographically greatest text is used. If there are no toxic examples, every score is 0.
    """
    ship_package(documents.sparkSession)
    with passing_snapshots(documents.sparkSession) as materialize:
        examples_df = _build_training_examples(
            documents, labels, max_examples, materialize
        )
        model = ToxicityModel(fit_lexicon(examples_df, config, materialize))
        scans_df = materialize(
            _with_scan(examples_df, "scan", model.lexicon, "toxic").select(
                "toxic", "scan"
            )
        )
        model = replace(model, **_fit_extreme_value_params(scans_df))
        evidence_table = scans_df.select(
            model.evidence(col("scan")).alias("evidence"), "toxic"
        ).toArrow()
        return replace(
            model,
            **_fit_logistic_regression(
                evidence_table["evidence"].to_numpy(),
                evidence_table["toxic"].to_numpy(),
            ),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the statistically significant ``passages`` of each document.

    Each passage has a zero-based ``start`` and a ``length`` in code points, its ``log_odds`` and its ``p_value``.

    Null or blank texts have no passages and get the minimum score. Long texts are not truncated. Ties between
    segments go to the shorter one. Every row gets a result, even if its ``doc_id`` is null or duplicated. Empty input
    returns an empty result. Scores depend only on the text, and other columns are ignored.
    """
    scan = col("scan")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.surprise(segment["log_odds"], scan["n_words"]))
        )

    passages = F.filter(
        transform(scan["segments"], with_p_value),
        lambda passage: passage["p_value"] <= max_p_value,
    )
    scans_df = _with_scan(
        documents.select(document_id(), "text"), "scan", model.lexicon
    )
    return scans_df.select(
        "doc_id", model.score(scan).alias("score"), passages.alias("passages")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    temp_column = unique_column_name(documents, "scan")
    return (
        _with_scan(documents, temp_column, model.lexicon)
        .filter(model.score(col(temp_column)) < threshold)
        .drop(temp_column)
    )
