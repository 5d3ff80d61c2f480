"""Tests that job results are unchanged when tasks fail after producing output and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql.classic.dataframe import DataFrame

from gaugehouse.llm import jobs


def fail_first_attempt(func):
    """Wrap `func` so a task's first attempt fails after yielding its rows and writing its files."""

    def wrapper(batches):
        yield from func(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return wrapper


@pytest.fixture
def run_twice(spark, small_sample, monkeypatch):
    """Return a function that runs a job normally, then with each mapInArrow task failing once."""
    map_in_arrow = DataFrame.mapInArrow
    read_parquet = DataFrameReader.parquet

    def run(job, fail_scans: bool = False) -> tuple[list, list]:
        baseline = sorted(job(spark, small_sample).collect())
        monkeypatch.setattr(
            DataFrame,
            "mapInArrow",
            lambda df, func, schema: map_in_arrow(df, fail_first_attempt(func), schema),
        )
        if fail_scans:
            monkeypatch.setattr(
                DataFrameReader,
                "parquet",
                lambda *args: add_identity_map(read_parquet(*args)),
            )
        return baseline, sorted(job(spark, small_sample).collect())

    def add_identity_map(df: DataFrame) -> DataFrame:
        return df.mapInArrow(iter, df.schema)

    return run


@pytest.mark.parametrize(
    "name",
    [
        "packed_pieces",
        "compressed_token_files",
        "near_duplicate_groups",
        "quality_scores",
        "embedding_neighbours",
    ],
)
def test_task_retries_produce_same_rows(run_twice, name):
    baseline, retried = run_twice(jobs.JOBS[name])
    assert baseline and retried == baseline


def test_task_retries_do_not_double_count_words(run_twice):
    baseline, retried = run_twice(jobs.language_model_scores)
    np.testing.assert_allclose(retried, baseline, rtol=1e-12)


@pytest.mark.parametrize("name", ["shuffled_shards", "sampled_segmentations"])
def test_randomised_jobs_are_deterministic_under_scan_retries(run_twice, name):
    baseline, retried = run_twice(jobs.JOBS[name], fail_scans=True)
    assert baseline and retried == baseline
