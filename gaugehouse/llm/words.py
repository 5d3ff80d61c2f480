"""Vectorized word splitting and n-gram hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    row_sums,
    arrow_to_ragged,
)


class Words(NamedTuple):
    """Dictionary-encoded words: a ragged array of ``codes`` that index into ``distinct``."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts with :func:`list_words` and dictionary-encode the words."""
    words, bounds = list_words(texts, lower)
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def list_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, optionally lowercasing A-Z. Null texts yield no words."""
    texts = texts.fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.values
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        bounds = lengths_to_bounds(is_nonempty)[bounds]
    return words, bounds


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, bounds = arrow_to_ragged(strings)
    positions = concat_ranges(np.zeros(len(strings), np.int64), np.diff(bounds))
    return splitmix64(row_sums(splitmix64(positions * 256 + data), bounds))


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's n-grams of length ``width``. A shorter, non-empty row yields one n-gram."""
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    ngram_bounds = lengths_to_bounds(counts)
    starts = concat_ranges(bounds[:-1], counts)
    ngram_hashes = hashes.take(starts)
    for offset in range(1, width):
        next_hashes = hashes.take(starts + offset, mode="clip")
        next_hashes[ngram_bounds[:-1][(lengths > 0) & (lengths <= offset)]] = 0
        ngram_hashes = splitmix64(ngram_hashes) + next_hashes
    return splitmix64(ngram_hashes), ngram_bounds
