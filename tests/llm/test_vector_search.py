"""Tests for k-means tree search: recall, exact scores and tie-breaking by id."""

from collections import defaultdict

import numpy as np

from gaugehouse.llm.kmeans_tree import KMeansTree
from gaugehouse.llm.vector_search import build_index

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(spark, rows):
    rows = [(*row, "extra", "extra") for row in rows]
    schema = "vec_id long, embedding array<float>, leaf string, block string"
    return spark.createDataFrame(rows, schema).coalesce(2)


def collect_neighbours(result_df) -> dict[int, list[tuple]]:
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def test_traversal_visits_each_leaf_once_in_best_bin_first_order():
    points = np.random.default_rng(0).normal(size=(3000, 4))
    tree = KMeansTree.fit(points, leaf_points=10, branching=4, seed=0)
    order = list(tree.best_bins(np.array([1.0, 0, 0, 0])))
    leaves = tree.leaves_of(points)
    assert sorted(order) == sorted(set(range(len(tree.centres))) - set(tree.children))
    assert set(leaves[np.argsort(-points[:, 0])[:10]]) <= set(order[: len(order) // 8])


def test_recall_with_varying_norms_and_duplicate_vectors(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.3, 3, (3000, 1))
    vectors[::3] = 3
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(
        vectors_df,
        leaf_rows=16,
        branching=6,
        sample_size=2000,
        block_bytes=200 * 12 * 8,
    )
    calibration = index.calibrate(queries_df, 10, sample_size=80)
    assert calibration.recall >= 0.95 and calibration.visits < 40
    neighbours = collect_neighbours(
        index.search(queries_df, 10, visits=calibration.visits)
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        scores = sum(vectors[:, axis] * vectors[query_id, axis] for axis in range(12))
        ranking = [row for row in np.argsort(-scores, kind="stable") if row != query_id]
        ids = {vec_id for vec_id, _ in neighbours[query_id]}
        assert len(ids) == 10
        assert neighbours[query_id] == [
            (row, scores[row]) for row in ranking if row in ids
        ]
        hits += len(ids & set(ranking[:10]))
    assert hits / 1500 >= 0.9


def test_small_index_returns_all_valid_rows_and_skips_invalid_ones(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (7, [-1.0, -1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    neighbours = collect_neighbours(build_index(vectors_df).search(vectors_df, 20))
    assert set(neighbours) == {0, 2, 3, 7} and neighbours[0] == [
        (2, 2.0),
        (3, 2.0),
        (7, -3.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(table(spark, [])).search(table(spark, [(1, [0.0, 1.0])]), 5).count()
        == 0
    )


def test_empty_queries_and_self_matches_return_no_results(spark):
    single_row_df = table(spark, [(0, [1.0])])
    index = build_index(single_row_df)
    assert (
        index.search(single_row_df, 5).count()
        == index.search(table(spark, []), 5).count()
        == 0
    )
