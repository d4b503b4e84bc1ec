"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Words and punctuation marks are counted by 64-bit hash in a table that grows with the corpus. Frequent (head) tokens
are broadcast with one slot each, and all other (tail) tokens share one extra slot. A window network predicts a masked
token's slot from its left and right context in two steps: a softmax over frequency classes, then a binary decision
tree within the class. The tail slot's probability is split by token count, joined in from the count table.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from blotter.llm.columns import select_id_and_text
from blotter.llm.token_tree import Decisions, TokenTree
from blotter.llm.window_network import (
    PADDING_ID,
    NetworkShape,
    WindowNetwork,
    unbuffered_rows,
    copy_with_native_dtype,
)
from blotter.llm.words import split_tokens
from blotter.llm.workers import (
    build_binary_array,
    chunk_batches,
    flatten_binary_array,
    lengths_to_offsets,
    ship_package,
)
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot

_HASH_TYPE = "<i8"
_WEIGHTS_PER_ROW = 2**14
_BATCHES_PER_CHUNK = 8
_SCORING_BATCH_SIZE = 4096

# Cap each batch's update to a class's tree at the equivalent of this many tokens.
_FULL_STEPS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Every token in the corpus is seen once per epoch.

    An epoch has several ``phases``, each over a disjoint subset of the documents. In a phase, every task starts from
    the same weights and trains on its own rows; the results are averaged, weighted by token count. Partitions are
    coalesced to about ``task_tokens`` per task, because averaging many short training runs makes little progress.

    At most ``slots`` tokens are broadcast. This bounds task memory, not the vocabulary size.
    """

    shape: NetworkShape = NetworkShape()
    slots: int = 2**20
    epochs: int = 1
    phases: int = 3
    batch_tokens: int = 1024
    task_tokens: int = 2**21
    learning_rate: float = 0.005
    tree_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Each slot's network input ID, frequency class, log relative frequency within that class, and tree path."""

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_log_shares: np.ndarray
    tree: TokenTree

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: NetworkShape) -> "Vocabulary":
        """Build equal-mass classes, so the top tokens each get their own. Rare tokens share one input ID per class."""
        weights = counts.clip(1)
        by_frequency = np.argsort(-counts, kind="stable")
        cum_mass = np.concatenate([[0], np.cumsum(weights[by_frequency])])
        classes = np.zeros(len(counts), np.int16)
        start = 0
        for class_id in range(shape.classes):
            classes[by_frequency[start:]] = class_id
            target_mass = cum_mass[start] + (cum_mass[-1] - cum_mass[start]) / (
                shape.classes - class_id
            )
            start = min(
                max(
                    start + 1, np.searchsorted(cum_mass, target_mass, side="right") - 1
                ),
                len(counts),
            )

        inputs = classes.astype(np.int32) + PADDING_ID + 1
        dedicated_inputs = np.arange(PADDING_ID + 1 + shape.classes, shape.inputs)[
            : np.count_nonzero(counts > 1)
        ]
        inputs[by_frequency[: len(dedicated_inputs)]] = dedicated_inputs
        class_mass = np.bincount(classes, weights, shape.classes).clip(weights.min())
        log_shares = np.log(weights / class_mass[classes]).astype(np.float32)
        return cls(
            inputs,
            classes,
            log_shares,
            np.log(class_mass / cum_mass[-1]),
            TokenTree.of(classes, weights),
        )

    def stretches(
        self,
        slots: np.ndarray,
        positions: np.ndarray,
        radius: int,
        batch_size: int,
        vectors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Decisions]]:
        """Place tokens at ``positions`` and yield the inputs, classes and tree decisions for each batch."""
        length = positions[-1] + 1 if len(positions) else 0
        inputs = np.full(length + 2 * radius, PADDING_ID, np.intp)
        targets = np.zeros(length, np.intp)
        inputs[positions + radius], targets[positions] = self.inputs[slots], slots
        classes = self.classes.take(targets).astype(np.intp)
        is_token = inputs[radius:-radius] != PADDING_ID
        for start in range(0, length, span := batch_size * _BATCHES_PER_CHUNK):
            decisions = Decisions(
                self.tree,
                vectors,
                targets[start : start + span],
                is_token[start : start + span],
            )
            for i in range(start, min(start + span, length), batch_size):
                batch_decisions = decisions.part(i - start, i - start + batch_size)
                yield inputs[i : i + batch_size + 2 * radius], classes[
                    i : i + batch_size
                ], batch_decisions


def _places(offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return each token's position after concatenating documents with ``radius`` padding tokens between them."""
    return np.arange(offsets[-1]) + radius * np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets)
    )


@dataclass(frozen=True)
class Head:
    """The sorted hashes of the frequent ``tokens`` and their ``counts``, with the tail count appended."""

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, max_size: int) -> "Head":
        """Select at most ``max_size`` of the most frequent tokens. Ties are all included or all excluded."""
        histogram = counts_df.groupBy("count").agg(count("*").alias("kinds")).collect()
        freqs, num_distinct = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
        )
        is_tail = np.cumsum(num_distinct) > max_size
        frequent = (
            counts_df.filter(col("count") > int(freqs[is_tail].max(initial=0)))
            .toArrow()
            .sort_by("token")
        )
        # As in Good-Turing smoothing, unseen tokens get the same total mass as tokens seen once.
        tail_count = (
            freqs[is_tail] @ num_distinct[is_tail] + num_distinct[freqs == 1].sum() + 1
        )
        return cls(
            frequent["token"].to_numpy(),
            np.append(frequent["count"].to_numpy(), tail_count),
        )

    def slots(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its index in the head, or to the last slot if it is a tail token."""
        encoded = pa.array(tokens).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        sort_order = np.argsort(distinct)
        slot_ids = np.empty(len(distinct), np.intp)
        slot_ids[sort_order] = np.searchsorted(self.tokens, distinct[sort_order])
        if len(self.tokens):
            slot_ids[self.tokens.take(slot_ids, mode="clip") != distinct] = len(
                self.tokens
            )
        return slot_ids[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class MaskedModel:
    """A fitted model. ``counts`` holds every training ``token`` with its ``count`` and is never collected."""

    training: TrainingConfig
    counts: DataFrame
    head: Head
    vocabulary: Vocabulary
    weights: np.ndarray
    vectors: np.ndarray


def hash_tokens(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the hashed ``tokens`` of each document, the input format for training and scoring."""
    ship_package(documents.sparkSession)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = split_tokens(chunk["text"], with_marks=True)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "tokens": build_binary_array(tokens.hashes(), tokens.rows),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        encode_partition, "doc_id long, tokens binary"
    )


def count_tokens(hashed_df: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the output of ``hash_tokens`` with its ``count``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(
                flatten_binary_array(batch["tokens"], _HASH_TYPE)[0]
            )
            yield pa.record_batch(counts.flatten(), names=["token", "count"])

    partial_counts_df = hashed_df.select("tokens").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _sum_over_tasks(hashed_df: DataFrame, size: int, task_fn) -> np.ndarray:
    """Sum one vector per task by shuffling it in blocks, so that only the total is collected to the driver."""
    offsets = np.append(np.arange(0, size, _WEIGHTS_PER_ROW), size)
    schema = "start long, section binary"

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = task_fn(
            flatten_binary_array(chunk["tokens"], _HASH_TYPE)
            for chunk in chunk_batches(batches, "tokens")
        )
        yield pa.record_batch(
            {
                "start": offsets[:-1],
                "section": build_binary_array(vector.astype(np.float32), offsets),
            }
        )

    def sum_blocks(group: pa.Table) -> pa.Table:
        values = flatten_binary_array(group["section"].combine_chunks(), np.float32)[
            0
        ].reshape(len(group), -1)
        return pa.table(
            {
                "start": group["start"][:1],
                "section": [values.sum(axis=0, dtype=float).tobytes()],
            }
        )

    sums = (
        hashed_df.select("tokens")
        .mapInArrow(emit_blocks, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .toArrow()
    )
    return (
        flatten_binary_array(sums.sort_by("start")["section"].combine_chunks(), float)[
            0
        ]
        if len(sums)
        else np.zeros(size)
    )


def fit_masked_model(
    hashed_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    materialize: Materializer = snapshot,
) -> MaskedModel:
    """Fit a model on the output of ``hash_tokens``, which is scanned several times and should be materialized.

    The model remains valid for as long as ``materialize`` retains its token counts.
    """
    counts_df = materialize(count_tokens(hashed_df))
    head = Head.of(counts_df, config.slots)
    vocabulary = Vocabulary.from_counts(head.counts, config.shape)
    vocabulary_broadcast = hashed_df.sparkSession.sparkContext.broadcast(
        (head, vocabulary)
    )
    radius = config.shape.radius
    batch_size = config.batch_tokens
    rate_by_count = (
        config.tree_rate * _FULL_STEPS / np.arange(batch_size + 1).clip(_FULL_STEPS)
    ).astype(np.float32)

    def train_phase(
        phase_df: DataFrame, weights: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def train_partition(token_chunks) -> np.ndarray:
            head, vocabulary = vocabulary_broadcast.value
            network = WindowNetwork(config.shape, weights)
            local_vectors = copy_with_native_dtype(vectors)
            n_tokens = 0
            for tokens, offsets in token_chunks:
                n_tokens = n_tokens + len(tokens)
                slots = head.slots(tokens)
                positions = _places(offsets, radius)
                with unbuffered_rows():
                    for inputs, classes, paths in vocabulary.stretches(
                        slots, positions, radius, batch_size, local_vectors
                    ):
                        update_tree = partial(
                            paths.learn,
                            rates=rate_by_count[np.bincount(classes)][classes],
                        )
                        network.learn(
                            inputs, classes, config.learning_rate, update_tree
                        )
            return (
                np.concatenate(
                    [network.weights - weights, (local_vectors - vectors).ravel(), [1]]
                )
                * n_tokens
            )

        total = _sum_over_tasks(
            phase_df, weights.size + vectors.size + 1, train_partition
        )
        deltas = (total[:-1] / max(total[-1], 1)).astype(np.float32)
        return weights + deltas[: weights.size], vectors + deltas[
            weights.size :
        ].reshape(vectors.shape)

    weights = config.shape.first_weights(vocabulary.class_log_shares, config.seed)
    vectors = np.zeros((config.shape.nodes, config.shape.node_width), np.float32)
    phase_id = pmod(xxhash64("doc_id", "tokens", lit(config.seed)), config.phases)
    num_partitions = math.ceil(head.counts.sum() / config.phases / config.task_tokens)
    for iteration in range(config.epochs * config.phases):
        phase_df = hashed_df.filter(phase_id == iteration % config.phases).coalesce(
            num_partitions
        )
        weights, vectors = train_phase(phase_df, weights, vectors)
    vocabulary_broadcast.unpersist()
    return MaskedModel(config, counts_df, head, vocabulary, weights, vectors)


def _score_slots(hashed_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Score documents assuming a count of one for each tail token, and list those tokens in the ``rest`` column."""
    model_state = (
        model.training,
        model.head,
        model.vocabulary,
        model.weights,
        model.vectors,
    )
    model_broadcast = hashed_df.sparkSession.sparkContext.broadcast(model_state)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config, head, vocabulary, weights, vectors = model_broadcast.value
        network = WindowNetwork(config.shape, weights)
        radius = config.shape.radius
        for chunk in chunk_batches(batches, "tokens"):
            tokens, offsets = flatten_binary_array(chunk["tokens"], _HASH_TYPE)
            slots, lengths = head.slots(tokens), np.diff(offsets)
            is_tail, positions = slots == len(head.tokens), _places(offsets, radius)
            with unbuffered_rows():
                batch_log_probs = [
                    network.log_probabilities(inputs, classes, paths.log_probabilities)
                    for inputs, classes, paths in vocabulary.stretches(
                        slots, positions, radius, _SCORING_BATCH_SIZE, vectors
                    )
                ]
            token_log_probs = np.concatenate([[], *batch_log_probs])[
                positions
            ] - is_tail * np.log(head.counts[-1])
            sums = np.bincount(
                np.repeat(np.arange(len(chunk)), lengths), token_log_probs, len(chunk)
            ).astype(float)
            tail = pa.ListArray.from_arrays(
                lengths_to_offsets(is_tail)[offsets], tokens[is_tail]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "log_likelihood": sums,
                    "rest": tail,
                }
            )

    return hashed_df.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, log_likelihood double, rest array<long>",
    )


def score_tokens(hashed_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Score the output of ``hash_tokens`` and materialize the result. The model may come from another corpus.

    Out-of-vocabulary tokens are scored as tail tokens with a count of one.
    """
    with passing_snapshots(hashed_df.sparkSession) as materialize:
        # Document IDs may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
        base_df = materialize(
            _score_slots(hashed_df, model).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        tail_df = base_df.select("row", explode("rest").alias("token"))
        tail_counts_df = (
            tail_df.groupBy("row", "token")
            .agg(count("*").alias("times"))
            .join(model.counts, "token")
        )
        corrections_df = tail_counts_df.groupBy("row").agg(
            F.sum(col("times") * log("count")).alias("gain")
        )
        log_likelihood = (col("log_likelihood") + coalesce("gain", lit(0.0))).alias(
            "log_likelihood"
        )
        scores_df = base_df.join(corrections_df, "row", "left").select(
            "doc_id", "n_tokens", log_likelihood
        )
        return snapshot(
            scores_df.withColumn(
                "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
            )
        )


def score_documents(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all documents and score each of them.

    Returns ``doc_id``, ``n_tokens``, ``log_likelihood`` (the sum of each token's natural log-probability given its
    context) and ``perplexity`` (the inverse geometric mean of those probabilities).

    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Long texts are not truncated.
    Each input row yields one output row, even if its ``doc_id`` is null or duplicated; empty input yields empty
    output. Other columns are ignored.
    """
    with passing_snapshots(documents.sparkSession) as materialize:
        hashed_df = materialize(hash_tokens(documents))
        return score_tokens(hashed_df, fit_masked_model(hashed_df, config, materialize))
