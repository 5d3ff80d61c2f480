"""Tests for the GRU language model: gradients, normalization, hidden state and held-out scores."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark import SparkContext

from gaugehouse.llm.arrays import lengths_to_bounds
from gaugehouse.llm.gru import END_SYMBOL, GruNetwork
from gaugehouse.llm.language_model import fit_language_model
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    split_words,
)

TINY_NETWORK = GruNetwork(
    np.array([0, 1, 1, 1, 2, 2, 3, 4], np.uint8), np.array([0, 1, 4, 6]), 5, 4
)
TRAINING_ROWS = [
    (i, generate_text(i, 150, ("north", "south")[i % 2])) for i in range(300)
] + [(-1, None)]


def compute_log_likelihoods(
    parameters: np.ndarray, docs: list[list[int]]
) -> np.ndarray:
    symbols = np.concatenate(docs).astype(np.uint16)
    return TINY_NETWORK.log_likelihoods(
        parameters, symbols, lengths_to_bounds(list(map(len, docs)))
    )


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_NETWORK.initial(np.ones(8), 0))
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents_df(spark, TRAINING_ROWS)
    return fit_language_model(
        train_df, head_words=60, lexicon_words=200, replica_tokens=8000
    )


def test_gradients_match_finite_differences(parameters):
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 8, (2, 4, 6)), rng.normal(0, 0.5, (5, 6))
    _, gradient, _ = TINY_NETWORK.gradient(parameters, *window)
    differences = [
        TINY_NETWORK.gradient(parameters + step, *window)[0]
        - TINY_NETWORK.gradient(parameters - step, *window)[0]
        for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(gradient, np.array(differences) / 2e-6, atol=1e-7)


def test_next_token_probabilities_sum_to_one(parameters):
    context = [3, 6, 1, 5, 7]
    prefix_score, *extended_scores = compute_log_likelihoods(
        parameters, [context, *([*context, token] for token in range(8))]
    )
    assert np.exp(np.array(extended_scores) - prefix_score).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(parameters):
    rng = np.random.default_rng(2)
    docs = [
        [*rng.integers(1, 8, length), END_SYMBOL]
        for length in (2500, 0, 9, 1700, 1, 1300, 40)
    ]
    unwindowed_scores = []
    for doc in docs:
        inputs, targets = np.array([[END_SYMBOL, *doc[:-1]], doc])[..., None]
        loss, _, _ = TINY_NETWORK.gradient(
            parameters, inputs, targets, np.zeros((5, 1))
        )
        unwindowed_scores.append(-loss * len(doc))
    np.testing.assert_allclose(
        compute_log_likelihoods(parameters, docs), unwindowed_scores, rtol=1e-10
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    scored = model.score(make_documents_df(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    for row in scored:
        token_counts = [
            counts[token] for token in [*split_words(texts[row.doc_id]), None]
        ]
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / smoothed_total) for n in token_counts), rel=1e-10
        )
        assert -np.inf < row.score < 0


def test_outperforms_unigram_baseline_on_held_out_text(spark, model):
    held_out = [
        (i, generate_text(i, 150, ("north", "south")[i % 2])) for i in range(1000, 1040)
    ]
    north, south = (text.split() for _, text in held_out[:2])
    mixed_text = " ".join(word for pair in zip(north, south) for word in pair)
    mixed_row, *scored = sorted(
        model.score(make_documents_df(spark, [(0, mixed_text), *held_out])).collect()
    )
    assert all((row.score - row.base_score) / row.n_tokens > 0.1 for row in scored)
    assert mixed_row.score < mixed_row.base_score


def test_scores_are_independent_of_partitioning_and_lexicon_size(
    spark, model, no_broadcasts
):
    train_df = make_documents_df(spark, TRAINING_ROWS).repartition(7)
    other_model = fit_language_model(
        train_df, head_words=60, lexicon_words=60, replica_tokens=8000
    )
    docs_df = make_documents_df(spark, TRAINING_ROWS[:20])
    scores, other_scores = (
        sorted(lm.score(docs_df).collect()) for lm in (model, other_model)
    )
    np.testing.assert_allclose(scores, other_scores, rtol=1e-6)


def test_replicas_train_identically_in_shared_and_separate_tasks(spark, monkeypatch):
    def fit_parameters(cores: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        options = {"head_words": 60, "replica_tokens": 400, "rounds": 1}
        return fit_language_model(train_df, **options).parameters

    train_df = make_documents_df(spark, TRAINING_ROWS[:60])
    np.testing.assert_array_equal(fit_parameters(cores=1), fit_parameters(cores=2))


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(make_documents_df(spark, [])).count() == 0
    untrained_model = fit_language_model(make_documents_df(spark, []))
    (row,) = untrained_model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score < 0
