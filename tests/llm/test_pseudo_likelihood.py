"""Tests for the masked language model's numerical correctness and training."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from blotter.llm.exponentials import LARGEST_EXPONENT, approximate_exp2, scaled_exp2
from blotter.llm.pseudo_likelihood import (
    TrainingConfig,
    Vocabulary,
    fit_masked_model,
    hash_tokens,
    score_documents,
    score_tokens,
)
from blotter.llm.token_tree import Decisions, TokenTree
from blotter.llm.window_network import PADDING_ID, NetworkShape, WindowNetwork
from blotter.sources.scratch import snapshot
from tests.llm.made_up import VOCABULARY, documents, edge_case_rows
from tests.support import assert_rows

SHAPE = NetworkShape(radius=2, inputs=9, embedding=3, hidden=4, classes=5)
SMALL_TRAINING_CONFIG = TrainingConfig(
    NetworkShape(inputs=128, classes=40),
    slots=2**16,
    phases=2,
    batch_tokens=64,
    learning_rate=0.01,
)


def random_network() -> WindowNetwork:
    size = len(SHAPE.first_weights(np.zeros(SHAPE.classes), seed=0))
    return WindowNetwork(SHAPE, np.random.default_rng(0).normal(size=size))


def test_gradient_matches_finite_differences():
    network = random_network()
    inputs = np.array(
        [
            PADDING_ID,
            PADDING_ID,
            3,
            3,
            8,
            PADDING_ID,
            PADDING_ID,
            5,
            PADDING_ID,
            PADDING_ID,
        ]
    )
    classes = np.array([1, 1, 4, 0, 0, 2])

    def loss(weights):
        return (
            -WindowNetwork(SHAPE, weights)
            .log_probabilities(inputs, classes)[inputs[2:-2] != PADDING_ID]
            .sum()
        )

    deltas = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(inputs, classes) == approx(numerical_gradient, abs=1e-6)


def test_sparse_updates_match_dense_updates():
    network = random_network()
    rng = np.random.default_rng(2)
    weights, mean_squares = network.weights.copy(), 0
    for step in range(1, 30):
        inputs = rng.integers(SHAPE.inputs, size=6)
        classes = rng.integers(SHAPE.classes, size=2)
        reference = WindowNetwork(SHAPE, weights)
        assert network.log_probabilities(inputs, classes) == approx(
            reference.log_probabilities(inputs, classes)
        )
        gradient = reference.gradient(inputs, classes)
        mean_squares = 0.99 * mean_squares + 0.01 * gradient**2 + 1e-8
        weights = weights - 0.05 * math.sqrt(1 - 0.99**step) * gradient / np.sqrt(
            mean_squares
        )
        network.learn(inputs, classes, 0.05)
    assert network.weights == approx(weights)


def test_exp2_approximation_is_proportional_to_exact_and_does_not_overflow():
    exponents = np.linspace(
        -LARGEST_EXPONENT, LARGEST_EXPONENT, 50_001, dtype=np.float32
    )
    ratios = approximate_exp2(exponents.copy()) / np.exp2(exponents.astype(float))
    assert np.abs(ratios / ratios.mean() - 1).max() < 5e-6
    odds = scaled_exp2(np.array([[900, -900], [901, -898], [0, -5000]], np.float32))
    assert odds / odds.sum(axis=0) == approx(
        np.array([[1 / 3, 0.2], [2 / 3, 0.8], [0, 0]]), abs=1e-6
    )


def test_token_probabilities_are_independent_of_batch_size():
    rng = np.random.default_rng(3)
    network = random_network()
    vocabulary = Vocabulary.from_counts(rng.integers(1, 50, 40), SHAPE)
    vectors = rng.normal(size=(7, 3))
    slots = rng.integers(40, size=100)
    positions = np.arange(100) + np.arange(100) // 30 * SHAPE.radius

    def compute_log_probs(batch_size: int) -> np.ndarray:
        batches = vocabulary.stretches(
            slots, positions, SHAPE.radius, batch_size, vectors
        )
        return np.concatenate(
            [
                network.log_probabilities(*batch, paths.log_probabilities)
                for *batch, paths in batches
            ]
        )

    assert compute_log_probs(1) == approx(compute_log_probs(200)) and compute_log_probs(
        7
    ) == approx(compute_log_probs(200))


def test_prediction_uses_bidirectional_context_and_masks_target_token():
    def predict(window):
        return [
            math.exp(*random_network().log_probabilities(np.array(window), [class_id]))
            for class_id in range(SHAPE.classes)
        ]

    assert sum(predict([1, 2, 3, 4, 5])) == approx(1)
    assert predict([1, 2, 3, 4, 5]) == predict([1, 2, 8, 4, 5])
    assert (
        predict([8, 2, 3, 4, 5]) != predict([1, 2, 3, 4, 5]) != predict([1, 2, 3, 4, 8])
    )


def test_within_class_probabilities_are_positive_and_sum_to_one():
    vocabulary = Vocabulary.from_counts(
        np.array([0, 900, 1, 40, 0, 7, 7, 1, 300, 0, 2], float), SHAPE
    )
    assert np.bincount(vocabulary.classes, np.exp(vocabulary.log_shares)) == approx(
        np.ones(SHAPE.classes)
    )
    assert vocabulary.log_shares[1] == 0 and np.isfinite(vocabulary.log_shares).all()
    assert (
        PADDING_ID < vocabulary.inputs.min() and vocabulary.inputs.max() < SHAPE.inputs
    )


def chain(seed: int) -> list[str]:
    """Generate a random walk over a cycle of 30 words, advancing one or two positions per step."""
    steps = random.Random(seed).choices((1, 2), k=100)
    return [VOCABULARY[(seed + offset) % 30] for offset in np.cumsum(steps)]


def test_token_tree_is_normalized_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    classes = np.array([1, 0, 1, 1, 2, 1, 1, 2])
    tree = TokenTree.of(classes, rng.integers(1, 9, 8))
    vectors = rng.normal(size=(5, 2))

    def make_decisions(node_vectors: np.ndarray) -> Decisions:
        return Decisions(tree, node_vectors, np.arange(8), np.ones(8, bool))

    def numerical_gradient(values: np.ndarray, loss) -> np.ndarray:
        deltas = 1e-6 * np.eye(values.size).reshape(-1, *values.shape)
        return np.reshape(
            [(loss(values + delta) - loss(values - delta)) / 2e-6 for delta in deltas],
            values.shape,
        )

    hidden = rng.normal(size=(2, 1)).repeat(8, axis=1)
    updated_vectors = vectors.copy()
    assert np.bincount(
        classes, np.exp(make_decisions(vectors).log_probabilities(hidden))
    ) == approx(np.ones(3))
    hidden_grad = make_decisions(updated_vectors).learn(hidden, rates=np.ones(8))
    assert hidden_grad == approx(
        numerical_gradient(
            hidden, lambda x: -make_decisions(vectors).log_probabilities(x).sum()
        ),
        abs=1e-6,
    )
    vectors_grad = numerical_gradient(
        vectors, lambda x: -make_decisions(x).log_probabilities(hidden).sum()
    )
    assert vectors - updated_vectors == approx(vectors_grad, abs=1e-6)


def make_hashed_tokens_df(spark, texts):
    return snapshot(
        hash_tokens(documents(spark, list(enumerate(map(" ".join, texts)))))
    )


def reference_log_likelihood(model, slots) -> float:
    """Compute the log-likelihood without batching, one token and one tree node at a time."""
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = (
        model.training.shape.layers(model.weights)
    )
    vocabulary = model.vocabulary
    tree = model.vocabulary.tree
    total = 0.0
    inputs = [PADDING_ID, PADDING_ID, *vocabulary.inputs[slots], PADDING_ID, PADDING_ID]
    for position, slot in enumerate(slots):
        context = np.concatenate(
            [embeddings[inputs[position + offset]] for offset in (0, 1, 3, 4)]
        )
        hidden = np.tanh(hidden_weights @ context + hidden_bias[:, 0])
        odds = np.exp(class_weights @ hidden + class_bias[:, 0])
        total += math.log(odds[vocabulary.classes[slot]] / odds.sum())
        path = f"{tree.leaves[slot]:b}"
        for depth in range(1, len(path)):
            node = tree.origins[slot] + int(path[:depth], 2)
            right_prob = 1 / (
                1 + math.exp(-tree.log_odds[node] - model.vectors[node] @ hidden[:4])
            )
            total += math.log(right_prob if path[depth] == "1" else 1 - right_prob)
    return total


def test_shuffling_raises_held_out_perplexity_and_scores_match_reference(spark):
    model = fit_masked_model(
        make_hashed_tokens_df(spark, map(chain, range(300))), SMALL_TRAINING_CONFIG
    )
    held_out_df = make_hashed_tokens_df(
        spark, [chain(1000), random.Random(0).sample(chain(1000), 100), chain(1001)[:1]]
    )
    scores = {row.doc_id: row for row in score_tokens(held_out_df, model).collect()}
    assert scores[0].perplexity < 3 and scores[1].perplexity > 30
    for doc_id, token_bytes in held_out_df.collect():
        expected = reference_log_likelihood(
            model, model.head.slots(np.frombuffer(token_bytes, "<i8"))
        )
        assert scores[doc_id].log_likelihood == approx(expected, rel=1e-4)


def test_context_distinguishes_tokens_within_class_regardless_of_partitioning(spark):
    config = replace(SMALL_TRAINING_CONFIG, shape=NetworkShape(inputs=128, classes=1))
    corpus_df = make_hashed_tokens_df(spark, map(chain, range(300)))
    held_out_df = make_hashed_tokens_df(
        spark, [chain(1000), random.Random(0).sample(chain(1000), 100)]
    )
    gains = []
    for num_partitions in (2, 64):
        model = fit_masked_model(corpus_df.repartition(num_partitions), config)
        original, shuffled = (
            score_tokens(held_out_df, model).orderBy("doc_id").collect()
        )
        assert original.perplexity < 10 and shuffled.perplexity > 30
        gains.append(math.log(30 / original.perplexity))
    slots = model.head.slots(
        np.frombuffer(held_out_df.filter("doc_id = 0").first().tokens, "<i8")
    )
    assert original.log_likelihood == approx(
        reference_log_likelihood(model, slots), rel=1e-4
    )
    assert gains[1] == approx(gains[0], rel=0.1)


@pytest.mark.parametrize("slots", [1, 8, 2**10])
def test_unigram_scores_match_token_counts_regardless_of_broadcast_size(spark, slots):
    counts = dict(zip(VOCABULARY, range(1, 41)))
    rows = [
        ((None, 7)[count % 2], " ".join([word] * count))
        for word, count in counts.items()
    ]
    # With one class and an untrained tree, probability equals relative frequency. Unseen tokens add 2 to the total here.
    unigram_config = TrainingConfig(
        NetworkShape(classes=1), slots=slots, phases=1, tree_rate=0
    )
    scores = (
        score_documents(documents(spark, rows), unigram_config)
        .orderBy("n_tokens")
        .collect()
    )
    total = sum(counts.values()) + 2
    expected = [count * math.log(count / total) for count in counts.values()]
    assert [row.log_likelihood for row in scores] == approx(expected, rel=1e-5)


def test_scores_edge_case_rows_and_empty_input(spark):
    scores = score_documents(
        documents(spark, edge_case_rows()), TrainingConfig(slots=2**12, phases=1)
    ).collect()
    counts = [0, 0, 0, 1, 2, 8, 14, 6, 1, 40_000, 80, 0, 80, 80, 80, 80]
    assert_rows(
        [row[:2] for row in scores],
        [(doc_id, count) for (doc_id, _), count in zip(edge_case_rows(), counts)],
    )
    assert all(
        1 < row.perplexity < math.inf if row.n_tokens else row[2:] == (0, None)
        for row in scores
    )
    assert score_documents(
        documents(spark, []), TrainingConfig(slots=8, phases=1)
    ).isEmpty()
