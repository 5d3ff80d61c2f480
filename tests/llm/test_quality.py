"""Tests for the quality classifier: convergence, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm import jobs
from gaugehouse.llm.quality import (
    NUM_FEATURES,
    fit_quality_model,
    filter_by_quality,
    ngram_features,
)
from gaugehouse.llm.svm import SparseRow, fit_linear_svm, fit_platt, sigmoid
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text

TEXT_CORRUPTERS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * (len(words) // 2)),
]


def make_labelled_rows(ids: range, language: str) -> list[tuple]:
    """Return (doc_id, text, label) rows, with every fourth text corrupted and labelled 0."""
    rows = [(i, generate_text(i, 30 + i % 200, language), int(i % 4 > 0)) for i in ids]
    return [
        (i, text if label else TEXT_CORRUPTERS[i % 3](text.split()), label)
        for i, text, label in rows
    ]


def fit(spark, rows: list[tuple], extra_labels: tuple = (), **options):
    labels = [*((doc_id, label) for doc_id, _, label in rows), *extra_labels]
    labels = spark.createDataFrame(labels, "doc_id long, label int").coalesce(2)
    return fit_quality_model(
        make_documents_df(spark, [row[:2] for row in rows]), labels, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_labels = [(1, 1), (2, None), (3, 7), (None, 0), (9999, 0), (240, 1)]
    return fit(
        spark, make_labelled_rows(range(241), "north"), ignored_labels, max_examples=150
    )


def test_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [1, -2, 0.5] + rng.normal(size=80))
    rows = [SparseRow(np.arange(3), point) for point in points]
    weights, converged = fit_linear_svm(
        rows, signs, 3, cost=0.5, tolerance=1e-6, max_epochs=20_000
    )
    candidates = np.vstack([weights, weights + rng.normal(0, 0.01, (500, 3))])
    hinge_loss = np.maximum(0, 1 - signs * (candidates @ points.T)).sum(axis=1)
    assert (
        converged
        and np.argmin(0.5 * (candidates**2).sum(axis=1) + 0.5 * hinge_loss) == 0
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(3 * margins - 1)
    assert fit_platt(margins, is_positive) == pytest.approx((3, -1), abs=0.15)


def test_log_count_ratios_use_all_consistent_labels_not_just_training_sample(model):
    counts = np.zeros((2, NUM_FEATURES))
    for _, text, label in make_labelled_rows(range(240), "north"):
        counts[label, ngram_features(pa.array([text]))[0]] += 1
    seen = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, seen] + 1
    expected = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    np.testing.assert_allclose(model.ratios[seen], expected)
    assert not model.ratios[~seen].any()


def test_filters_corrupted_texts_even_in_unlabelled_language(spark, model):
    rows = make_labelled_rows(range(500, 600), "north") + make_labelled_rows(
        range(600, 700), "south"
    )
    docs = make_documents_df(spark, [row[:2] for row in rows])
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.first().score == "extra"
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in rows if row[2]
    ]


def test_scores_every_row_independently(spark, model):
    scored_rows = model.score(make_documents_df(spark, make_edge_case_rows())).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        (expected,) = model.probabilities(pa.array([row.text], pa.string()))
        assert 0 <= row.score <= 1 and row.score == pytest.approx(expected)
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0], 0.25)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    prior_model = fit(
        spark, [(i, generate_text(i, 9), label) for i, label in enumerate(labels)]
    )
    assert prior_model.probabilities(pa.array(["any text", None])) == pytest.approx(
        [score, score]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    scores_df = jobs.quality_scores(spark, sample).filter("held_out")
    predictions = scores_df.join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= 0.95
        )
