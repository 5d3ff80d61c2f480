"""Tests that a saved model reproduces the fitted model's output without refitting."""

import numpy as np
import pytest

from gaugehouse.llm import jobs
from gaugehouse.llm.language_model import LanguageModel, fit_language_model
from gaugehouse.llm.quality import QualityModel
from tests.llm.corpus import make_documents_df

FIT_FUNCTIONS = {
    "quality_scores": "fit_quality_model",
    "language_model_scores": "fit_language_model",
    "embedding_neighbours": "build_index",
}


@pytest.mark.parametrize("job", FIT_FUNCTIONS)
def test_loaded_model_matches_fitted_model(
    spark, small_sample, target, monkeypatch, job
):
    expected = sorted(jobs.JOBS[job](spark, small_sample, save_model=target).collect())
    monkeypatch.delattr(jobs, FIT_FUNCTIONS[job])
    actual = sorted(jobs.JOBS[job](spark, small_sample, model=target).collect())
    assert expected
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_untrained_model_round_trips_and_fails_to_load_as_wrong_type(spark, target):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "a b")])
    untrained_model.save(spark, target)
    assert (
        LanguageModel.load(spark, target).score(docs_df).first()
        == untrained_model.score(docs_df).first()
    )
    with pytest.raises(ValueError, match="holds no quality model"):
        QualityModel.load(spark, target)
