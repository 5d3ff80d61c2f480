"""Tests that shards have exact sizes, preserve every row and are uniformly shuffled."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from gaugehouse.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import make_edge_case_rows, make_documents_df


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    outcome_counts = Counter(
        tuple(sample_hypergeometric(rng, population, 4)) for _ in range(20_000)
    )
    for outcome, count in outcome_counts.items():
        combinations = np.prod([comb(n, k) for n, k in zip(population, outcome)])
        assert sum(outcome) == 4 and count / 20_000 == pytest.approx(
            combinations / comb(9, 4), abs=0.01
        )


def test_separately_sampled_matrix_rows_match_marginals_at_scale():
    row_sums = np.array([7, 0, 30, 2, 1]) * 10**9
    column_sums = np.full(8, 5 * 10**9)
    matrix = np.array(
        [CommunicationMatrix(row_sums, column_sums, 3).row(row) for row in range(5)]
    )
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == column_sums
    ).all()
    np.testing.assert_allclose(matrix, np.outer(row_sums, [1 / 8] * 8), rtol=1e-3)


def test_slots_are_contiguous_and_uncorrelated_with_input_order(spark):
    df = spark.range(0, 4000, 1, 1).union(spark.range(4000, 10_001, 1, 5))
    assignments = np.array(sorted(shuffle_into_shards(df, 3).collect()))
    for shard, size in enumerate([3334, 3334, 3333]):
        assert sorted(assignments[assignments[:, 1] == shard, 2]) == list(range(size))
    positions = assignments[:, 1] * 3334 + assignments[:, 2]
    for x, y in ((assignments[:, 0], positions), (positions[:-1], positions[1:])):
        bin_counts = np.histogram2d(x, y, 10)[0]
        assert 45 < ((bin_counts - 100) ** 2 / 100).sum() < 125
    assert np.array_equal(sorted(shuffle_into_shards(df, 3).collect()), assignments)
    assert not np.array_equal(
        sorted(shuffle_into_shards(df, 3, seed=1).collect()), assignments
    )


@pytest.mark.parametrize("count", [0, 5, None])
def test_written_shards_contain_every_row_exactly_once(spark, target, count):
    docs = make_documents_df(spark, make_edge_case_rows()[:count])
    shards_df = write_shards(docs, target, 16)
    data_cols = [name for name in docs.columns if name not in ("shard", "slot")]
    assert Counter(shards_df.select(data_cols).collect()) == Counter(
        docs.select(data_cols).collect()
    )
    positions = sorted(row.slot * 16 + row.shard for row in shards_df.collect())
    assert positions == list(range(docs.count()))
