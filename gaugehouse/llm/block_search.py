"""Top-k maximum inner product search over one block of vectors, run inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    ragged_to_arrow,
    concat_ranges,
    run_bounds,
)

SEARCH_RESULT_SCHEMA = (
    "query_id long, found array<struct<vec_id:long,score:double,leaf:int>>"
)
# Maximum size of either dimension of a score matrix.
_TILE_SIZE = 2048


def as_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padded or truncated to ``width`` columns."""
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class SearchBlock:
    """A block of (``vec_id``, ``embedding``, ``leaf``) rows for k-nearest-neighbour search.

    Ties are broken by the smaller id and each query excludes its own row, so only the first
    ``k + 1`` copies of a duplicate vector can be returned. The rest are pruned before scoring.
    """

    def __init__(self, rows: pa.Table, width: int, k: int):
        vectors = as_matrix(rows, width)
        ids = rows["vec_id"]
        leaves = rows["leaf"]
        vector_bytes = ragged_to_arrow(
            vectors.ravel(), np.arange(len(rows) + 1) * width
        )
        vector_codes = vector_bytes.dictionary_encode().indices.to_numpy()
        order = np.lexsort((ids.to_numpy(), vector_codes, leaves.to_numpy()))
        bounds = run_bounds(vector_codes[order])
        order = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k + 1))]
        self.vectors, self.k = vectors[order], k
        self.ids = ids.to_numpy()[order]
        self.leaves = leaves.to_numpy()[order]

    def nearest(self, queries: pa.Table) -> pa.Table:
        """Return each query's top-k rows within its ``leaves``, or all leaves if not specified."""
        starts = range(0, max(len(queries), 1), _TILE_SIZE)
        return pa.concat_tables(
            self._nearest(queries.slice(start, _TILE_SIZE)) for start in starts
        )

    def _nearest(self, queries: pa.Table) -> pa.Table:
        query_vectors = as_matrix(queries, self.vectors.shape[1])
        query_idx, row_idx = self._shortlist(
            query_vectors, queries["vec_id"].to_numpy(), self._visits(queries)
        )
        # Matmul can round equal sums differently, so rescore in a fixed order to break ties by id.
        scores = np.zeros(len(query_idx))
        for query_dim, row_dim in zip(query_vectors.T, self.vectors.T):
            scores += query_dim[query_idx] * row_dim[row_idx]
        counts = np.bincount(query_idx, minlength=len(query_vectors))
        top_k_counts = np.minimum(counts, self.k)
        top_k_idx = np.lexsort((self.ids[row_idx], -scores, query_idx))[
            concat_ranges(lengths_to_bounds(counts)[:-1], top_k_counts)
        ]
        columns = {
            "vec_id": self.ids[row_idx],
            "score": scores,
            "leaf": self.leaves[row_idx],
        }
        neighbours = pa.record_batch(columns).take(top_k_idx).to_struct_array()
        neighbour_lists = pa.ListArray.from_arrays(
            lengths_to_bounds(top_k_counts).astype(np.int32), neighbours
        )
        return pa.table({"query_id": queries["vec_id"], "found": neighbour_lists})

    def _visits(self, queries: pa.Table) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield ``(query indices, row slice)`` for each tile of rows that some query probes."""
        if "leaves" in queries.column_names:
            leaf_lists = queries["leaves"].combine_chunks()
            order = np.argsort(leaf_lists.flatten().to_numpy(), kind="stable")
            probe_leaves = leaf_lists.flatten().to_numpy()[order]
            probe_queries = leaf_lists.value_parent_indices().to_numpy()[order]
            row_leaves = self.leaves
        else:
            probe_leaves = np.zeros(len(queries))
            probe_queries = np.arange(len(queries))
            row_leaves = np.zeros(len(self.ids))
        for start, stop in pairwise(run_bounds(row_leaves)):
            leaf_queries = probe_queries[
                slice(
                    *np.searchsorted(
                        probe_leaves, [row_leaves[start], row_leaves[start] + 1]
                    )
                )
            ]
            for tile_start in range(
                start, stop if len(leaf_queries) else start, _TILE_SIZE
            ):
                yield leaf_queries, slice(
                    tile_start, min(tile_start + _TILE_SIZE, stop)
                )

    def _shortlist(
        self,
        query_vectors: np.ndarray,
        query_ids: np.ndarray,
        tiles: Iterable[tuple[np.ndarray, slice]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of top-k candidates, allowing for rounding error."""
        tolerance = (
            1e-12
            * np.abs(query_vectors).sum(axis=1)
            * np.abs(self.vectors).max(initial=0)
        )
        top_scores = np.full((len(query_vectors), self.k), np.finfo(float).min)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for tile_queries, rows in tiles:
            scores = query_vectors[tile_queries] @ self.vectors[rows].T
            scores[query_ids[tile_queries, None] == self.ids[rows]] = -np.inf
            merged = np.partition(
                np.hstack([top_scores[tile_queries], scores]), -self.k, axis=1
            )
            top_scores[tile_queries] = merged[:, -self.k :]
            query_idx, row_idx = np.nonzero(
                scores
                >= (top_scores[tile_queries, 0] - tolerance[tile_queries])[:, None]
            )
            candidates.append(
                (
                    tile_queries[query_idx],
                    rows.start + row_idx,
                    scores[query_idx, row_idx],
                )
            )
        query_idx, row_idx, candidate_scores = map(np.concatenate, zip(*candidates))
        keep_mask = candidate_scores >= (top_scores[:, 0] - tolerance)[query_idx]
        return query_idx[keep_mask], row_idx[keep_mask]
