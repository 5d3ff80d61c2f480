"""Shingle sets, MinHash signatures and exact Jaccard comparisons for a batch of texts."""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    element_row_indices,
    run_bounds,
)
from gaugehouse.llm.words import hash_ngrams, hash_strings, split_words

_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``width``-word shingles have Jaccard similarity >= ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array."""
        codes, bounds, vocabulary = split_words(texts)
        shingles, bounds = hash_ngrams(
            hash_strings(vocabulary).take(codes), bounds, self.width
        )
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        return shingles[is_first[:-1]], lengths_to_bounds(is_first)[bounds]

    def components(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the lowest index in its connected component, using exact Jaccard."""
        shingles, bounds = self.sets(texts)
        sizes = np.diff(bounds)
        intersections = _intersection_sizes(shingles, bounds)
        adjacency = (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes + sizes[:, None] - intersections)
        )
        np.fill_diagonal(adjacency, True)
        labels = np.arange(len(texts))
        while not np.array_equal(
            labels, min_labels := np.where(adjacency, labels, len(texts)).min(axis=1)
        ):
            labels = min_labels[min_labels]
        return labels


def compute_digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set, or null for an empty set."""
    digests = [
        blake2b(shingles[start:stop], digest_size=16).digest() if stop > start else None
        for start, stop in pairwise(bounds.tolist())
    ]
    return pa.array(digests, pa.binary())


def minhash(shingles: np.ndarray, bounds: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of 16-bit values for each set.

    The fraction of positions where two signatures match estimates their Jaccard similarity.
    """
    multipliers = splitmix64(np.arange(num_hashes)).astype(np.uint32) | 1
    min_hashes = np.zeros((num_hashes, len(bounds) - 1), np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    for chunk_start, chunk_stop in pairwise(
        run_bounds(bounds[nonempty_rows] // _CACHED_SHINGLES)
    ):
        rows = nonempty_rows[chunk_start:chunk_stop]
        values = shingles[bounds[rows[0]] : bounds[rows[-1] + 1]].astype(np.uint32) | 1
        starts, permuted = bounds[rows] - bounds[rows[0]], np.empty_like(values)
        min_hashes[:, rows] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(splitmix64(min_hashes.T).astype(np.uint16))


def _intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix products over shingles in two or more sets."""
    num_sets = len(bounds) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    row_indices = element_row_indices(bounds)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column_bounds = lengths_to_bounds(doc_freqs[doc_freqs > 1])
    column_indices = element_row_indices(column_bounds)
    intersections = np.zeros((num_sets, num_sets), np.int64)
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, len(column_bounds) - 1, block_width):
        offsets = column_bounds[start : start + block_width + 1]
        incidence = np.zeros((num_sets, len(offsets) - 1), np.float32)
        incidence[
            row_indices[offsets[0] : offsets[-1]],
            column_indices[offsets[0] : offsets[-1]] - start,
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
