"""Approximate maximum inner product search using a k-means tree, with calibrated recall.

The tree is fitted on a bounded sample and broadcast. Each vector is assigned to a leaf, and the
concatenated leaves are partitioned into equal-sized blocks, so a large leaf spans several blocks.
A query traverses the tree best-bin-first and is routed only to the blocks of the leaves it visits.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    element_row_indices,
    concat_ranges,
    run_bounds,
)
from gaugehouse.llm.block_search import SEARCH_RESULT_SCHEMA, SearchBlock, as_matrix
from gaugehouse.llm.kmeans_tree import KMeansTree
from gaugehouse.llm.model_files import read_arrays, read_model_table, write_model
from gaugehouse.llm.tasks import Batches, broadcast_model
from gaugehouse.operators.frames import spread
from gaugehouse.operators.joins import broadcast_if_small
from gaugehouse.sources.workspace import materialize

logger = logging.getLogger(__name__)

_MODEL_KIND = "vector index"
_QUERIES_PER_TASK = 1 << 15
_QUERIES_PER_BATCH = 256
_MIN_POINTS_PER_LEAF = 8
_WIDENING_FACTOR = 1.1


class Calibration(NamedTuple):
    """The number of leaves to visit per query and the recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class _IndexLayout:
    """A k-means tree and the row offsets of each leaf when all leaves are concatenated."""

    tree: KMeansTree
    bounds: np.ndarray
    block_rows: int

    def blocks_of(self, leaves: np.ndarray, ids: np.ndarray) -> np.ndarray:
        sizes = (self.bounds[leaves + 1] - self.bounds[leaves]).astype(np.uint64)
        return (
            self.bounds[leaves] + (splitmix64(ids) % sizes).astype(np.int64)
        ) // self.block_rows

    def route(
        self, query: np.ndarray, visits: int, rows_needed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks and leaves to probe for a query, as parallel arrays.

        Visits ``visits`` leaves, then continues until they contain at least ``rows_needed`` rows.
        """
        visited = []
        for leaf in self.tree.best_bins(query):
            visited.append(leaf)
            rows_needed -= self.bounds[leaf + 1] - self.bounds[leaf]
            if len(visited) >= visits and rows_needed <= 0:
                break
        leaves = np.sort(visited)
        first_blocks = self.bounds[leaves] // self.block_rows
        block_counts = (
            (self.bounds[leaves + 1] - 1) // self.block_rows - first_blocks + 1
        )
        return concat_ranges(first_blocks, block_counts), leaves.repeat(block_counts)


@dataclass(frozen=True)
class VectorIndex:
    """The indexed rows (``vec_id``, ``embedding``, ``leaf``) and their block layout."""

    rows: DataFrame
    layout: _IndexLayout

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        visits: int | None = None,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours (all, if there are fewer), excluding itself.

        Queries have the same schema as the input vectors; invalid ones return no results. Returns
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double
        precision. Ties are broken by the smaller id. If ``visits`` is not given, it is calibrated
        to reach the target ``recall``.
        """
        visits = visits or self.calibrate(queries, k, recall).visits
        get_layout = broadcast_model(self.rows.sparkSession, self.layout)
        dim = self.layout.tree.centres.shape[1]

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                    yield _build_probes(
                        get_layout(),
                        batch.slice(offset, _QUERIES_PER_BATCH),
                        visits,
                        k + 1,
                    )

        @F.arrow_udf("long")
        def assign_blocks(leaves: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(get_layout().blocks_of(leaves.to_numpy(), ids.to_numpy()))

        def search_block(probes: pa.Table, rows: pa.Table) -> pa.Table:
            return SearchBlock(rows, dim, k).nearest(probes)

        queries = _clean_vectors(queries)
        schema = f"{queries.schema.toDDL()}, block long, leaves array<int>"
        probes = queries.mapInArrow(route_queries, schema)
        probes = materialize(probes, "probes")
        # Mitigate skew by replicating hot blocks and salting their queries across the replicas.
        replicas = probes.groupBy("block").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n")
        )
        replicas = broadcast_if_small(materialize(replicas, "block-copies"))
        probes = probes.join(replicas, "block").withColumn(
            "copy", F.pmod(F.xxhash64("vec_id"), "n")
        )
        rows = self.rows.withColumn("block", assign_blocks("leaf", "vec_id")).join(
            replicas, "block"
        )
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        left, right = (
            spread(side.drop("n"), "block", "copy").groupBy("block", "copy")
            for side in (probes, rows)
        )
        candidates = left.cogroup(right).applyInArrow(
            search_block, SEARCH_RESULT_SCHEMA
        )
        return _select_top_k(candidates, k).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> Calibration:
        """Increase the number of leaf visits until a query sample reaches the target recall.

        Ground truth comes from one brute-force scan of the index. The sample's recall must exceed
        the target by at least two standard errors.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must lie above 0 and be at most 1")
        tree = self.layout.tree
        dim = self.layout.tree.centres.shape[1]
        sample = (
            _clean_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
        )
        get_sample = broadcast_model(self.rows.sparkSession, sample)

        def search_exact(batches: Batches) -> Batches:
            for batch in batches:
                yield from SearchBlock(pa.table(batch), dim, k).nearest(
                    get_sample()
                ).to_batches()

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_exact, SEARCH_RESULT_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        required_visits = [
            _visits_needed(tree.best_bins(vector), true_leaves[query_id])
            for query_id, vector in zip(
                sample["vec_id"].to_pylist(), as_matrix(sample, dim)
            )
            if query_id in true_leaves
        ]
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(required <= visits) for required in required_visits] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
                logger.info(
                    "%d leaf visits give a recall of %.3f", visits, recalls.mean()
                )
                return Calibration(visits, float(recalls.mean()))
            visits = int(np.ceil(visits * _WIDENING_FACTOR))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree and all rows so that :meth:`load` can restore the index."""
        tree = self.layout.tree
        arrays = {
            "centres": tree.centres,
            "reach": tree.reach,
            "children": [
                (node, span.start, span.stop) for node, span in tree.children.items()
            ],
            "bounds": self.layout.bounds,
            "block_rows": self.layout.block_rows,
        }
        write_model(spark, folder, _MODEL_KIND, arrays, rows=self.rows)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load a saved index. Its search results are identical to the original's."""
        arrays = read_arrays(spark, folder, _MODEL_KIND)
        children = {
            node: range(start, stop)
            for node, start, stop in arrays["children"].tolist()
        }
        tree = KMeansTree(arrays["centres"], arrays["reach"], children)
        layout = _IndexLayout(tree, arrays["bounds"], int(arrays["block_rows"]))
        return cls(read_model_table(spark, folder, "rows"), layout)


def build_index(
    vectors: DataFrame,
    leaf_rows: int = 48,
    branching: int = 32,
    sample_size: int = 1 << 16,
    block_bytes: int = 32 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    The tree is fitted on at most ``sample_size`` rows, sampled by id hash. It targets
    ``leaf_rows`` rows per leaf, as far as the sample size allows. A query produces one candidate
    list per block it probes, so blocks are as large as ``block_bytes`` permits while still
    leaving one per core. Block size does not affect results.

    A row is invalid if its id is null or its vector is null, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. An empty index returns no results.
    """
    valid_df = materialize(_clean_vectors(vectors), "vectors")
    count, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_key = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    sample = valid_df.filter(sample_key < 1.1 * sample_size / max(count, 1)).orderBy(
        sample_key
    )
    points = as_matrix(sample.limit(sample_size).toArrow(), dim or 1)
    points = points if len(points) else np.ones((1, dim or 1))
    points_per_leaf = max(leaf_rows * len(points) / max(count, 1), _MIN_POINTS_PER_LEAF)
    tree = KMeansTree.fit(points, points_per_leaf, branching, seed)
    get_tree = broadcast_model(vectors.sparkSession, tree)

    def assign_leaves(batches: Batches) -> Batches:
        for batch in batches:
            leaves = get_tree().leaves_of(as_matrix(pa.table(batch), dim))
            yield batch.append_column("leaf", pa.array(leaves))

    rows = valid_df.mapInArrow(assign_leaves, f"{valid_df.schema.toDDL()}, leaf int")
    rows = materialize(rows, "index")
    leaf_sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = max(1, min(block_bytes // points[0].nbytes, -(-count // parallelism)))
    return VectorIndex(
        rows, _IndexLayout(tree, lengths_to_bounds(leaf_sizes), block_rows)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = spread(df.filter(is_valid), "vec_id").groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("embedding"))


def _build_probes(
    layout: _IndexLayout, queries: pa.RecordBatch, visits: int, min_rows: int
) -> pa.RecordBatch:
    """Return one row per query and probed block, listing the leaves to search in that block."""
    vectors = as_matrix(pa.table(queries), layout.tree.centres.shape[1])
    blocks, leaves = zip(
        *(layout.route(vector, visits, min_rows) for vector in vectors)
    )
    query_indices = element_row_indices(
        lengths_to_bounds([len(query_blocks) for query_blocks in blocks])
    )
    blocks, leaves = np.concatenate(blocks), np.concatenate(leaves).astype(np.int32)
    bounds = run_bounds(blocks * len(queries) + query_indices).astype(np.int32)
    probes = queries.take(query_indices[bounds[:-1]]).append_column(
        "block", pa.array(blocks[bounds[:-1]])
    )
    return probes.append_column("leaves", pa.ListArray.from_arrays(bounds, leaves))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select("query_id", F.inline("found")).select(
        "query_id",
        F.row_number().over(rank_window).alias("rank"),
        "vec_id",
        "score",
        "leaf",
    )
    return ranked.filter(F.col("rank") <= k)


def _visits_needed(order: Iterator[int], true_leaves: list[int]) -> np.ndarray:
    """Return the number of leaf visits needed to reach each true neighbour."""
    target_leaves = set(true_leaves)
    visits_by_leaf = {}
    for visits, leaf in enumerate(order, 1):
        if leaf in target_leaves:
            visits_by_leaf[leaf] = visits
        if len(visits_by_leaf) == len(target_leaves):
            break
    return np.array([visits_by_leaf[leaf] for leaf in true_leaves])
