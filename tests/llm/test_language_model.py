"""Test the GRU against a reference implementation, and scoring on counts and held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookspark.llm import gru
from bookspark.llm.language_model import score_documents
from tests.llm.samples import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)

TINY_MODEL_SHAPE = gru.ModelShape(hidden=4, classes=3, class_size=2)


@pytest.fixture
def weights():
    size = len(gru.init_weights(TINY_MODEL_SHAPE, np.ones(TINY_MODEL_SHAPE.symbols)))
    return np.random.default_rng(1).normal(0, 0.8, size)


def reference_log_likelihood(weights, symbols):
    embedding, recurrent, class_weights, symbol_weights = TINY_MODEL_SHAPE.split(
        weights
    )
    state = np.zeros(TINY_MODEL_SHAPE.hidden)
    total = 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        update, reset = 1 / (
            1 + np.exp(-embedding[:2, previous] - state @ recurrent[:2])
        )
        candidate = np.tanh(embedding[2, previous] + reset * (state @ recurrent[2]))
        state = (1 - update) * state + update * candidate
        class_id, member_id = divmod(symbol, TINY_MODEL_SHAPE.class_size)
        for layer, target in (
            (class_weights, class_id),
            (symbol_weights[class_id], member_id),
        ):
            logits = layer @ [*state, 1]
            total += logits[target] - np.logaddexp.reduce(logits)
    return total


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(TINY_MODEL_SHAPE.symbols, size=(2, 5, 3))
    state = rng.normal(size=(3, TINY_MODEL_SHAPE.hidden))

    def compute_loss(trial_weights):
        return (
            -gru.ForwardPass(TINY_MODEL_SHAPE, trial_weights, state, inputs, targets)
            .log_probabilities()
            .sum()
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    gradient = gru.ForwardPass(
        TINY_MODEL_SHAPE, weights, state, inputs, targets
    ).gradient()
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "LANES", 3)
    monkeypatch.setattr(gru, "WINDOW", 2)
    rng = random.Random(3)
    sequences = [
        [*rng.choices(range(1, 6), k=size), gru.END]
        for size in (0, 40, 3, 17, 17, 1, 90)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = gru.log_likelihoods(
        TINY_MODEL_SHAPE, weights, np.concatenate(sequences), offsets
    )
    np.testing.assert_allclose(
        actual, [reference_log_likelihood(weights, sequence) for sequence in sequences]
    )


@pytest.mark.parametrize("max_common_words", [20, 10**6])
def test_counts_and_base_score_match_brute_force(spark, max_common_words):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, rng.randrange(60)).title()) for n in range(60)
    ] + make_edge_case_rows()
    held_out_flags = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), None] for _, text in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_flags)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = {
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        ): sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for (doc_id, _), tokens, is_held_out in zip(
            rows, tokenized_docs, held_out_flags
        )
    }

    held_out = (F.col("doc_id") % 2).eqNullSafe(0)
    actual = score_documents(
        make_documents_df(spark, rows), held_out, TINY_MODEL_SHAPE, max_common_words
    ).collect()
    assert len(actual) == len(rows) and all(-math.inf < row.score < 0 for row in actual)
    assert {row[:5]: row.base_score for row in actual} == pytest.approx(expected)


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(5)

    def make_cyclic_text(step):
        start = rng.randrange(12)
        return " ".join(f"w{(start + step * n) % 12}" for n in range(200))

    rows = [(n, make_cyclic_text(1)) for n in range(120)] + [
        (-1, make_cyclic_text(1)),
        (-2, make_cyclic_text(-1)),
    ]

    def score_held_out(num_partitions):
        docs_df = make_documents_df(spark, rows, num_partitions)
        scores_df = score_documents(docs_df, F.col("doc_id") < 0, shard_tokens=5000)
        return scores_df.filter("held_out").orderBy(F.desc("doc_id")).collect()

    forward_row, backward_row = score_held_out(2)
    assert (
        backward_row.score < backward_row.base_score
        and forward_row.score > 0.7 * forward_row.base_score
    )
    assert score_held_out(3)[0].score == pytest.approx(forward_row.score)


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), F.lit(True)
    ).collect()
    assert row[2:6] == (3, 0, 0, pytest.approx(0)) and math.isfinite(row.score)
