"""Forward-filtering backward-sampling over SentencePiece lattices, for one batch of texts.

A segmentation is sampled with probability proportional to the product of its pieces'
probabilities, each raised to ``alpha``. A text's lattice splits into independent chunks wherever
no piece spans two adjacent bytes, such as before every word. The forward pass therefore runs once
per distinct chunk, and the backward pass once per occurrence.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    ragged_to_arrow,
    concat_ranges,
    take_rows,
    arrow_to_ragged,
)

_SPACE_MARK = "▁"
# Penalise byte pieces so heavily that they are sampled only where no other piece matches.
_BYTE_FALLBACK_PENALTY = 100.0


class _Lattice(NamedTuple):
    """Edges grouped by target node, each with its conditional probability given that node."""

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


class PieceModel:
    """The vocabulary and piece weights of a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities. A BPE model's are merge ranks, so its pieces
    get a Zipf distribution by rank instead. Texts are not normalised, so decoding is lossless.
    """

    def __init__(self, path: str, alpha: float = 0.5):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError("only a model with byte fallback can encode every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._pieces = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(): piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        id_to_bytes = {piece: text for text, piece in self._pieces.items()}
        id_to_bytes |= {
            int(piece): bytes([byte]) for byte, piece in enumerate(self._byte_ids)
        }
        self._spelling = arrow_to_ragged(
            pa.array([id_to_bytes.get(piece, b"") for piece in ids])
        )
        self._prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.weights = alpha * scores
        self.weights[self._byte_ids] = self.weights.min() - _BYTE_FALLBACK_PENALTY

    def sample(
        self, texts: pa.Array, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample piece ids as a ragged array. Each row depends only on its text and key."""
        texts = texts.fill_null("")
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        data, bounds = arrow_to_ragged(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = ragged_to_arrow(data, chunk_bounds).dictionary_encode()
        lattice = self._filter_forward(*arrow_to_ragged(chunks.dictionary))

        # Each random draw is a hash of the row's key and the position within its text.
        row_seeds = splitmix64(keys) - bounds[:-1].astype(np.uint64)
        seeds = row_seeds.repeat(np.diff(np.searchsorted(chunk_bounds, bounds)))
        node = lattice.last_node.take(chunks.indices.to_numpy())
        position = chunk_bounds[1:]
        piece_lengths = np.diff(self._spelling[1])
        piece_by_start = np.full(len(data), -1, np.int32)
        while len(node):
            draw = (
                splitmix64(seeds + position.view(np.uint64)) >> np.uint64(40)
            ).astype(np.float32)
            edge = _sample_edges(lattice, node, (draw + 0.5) / 2**24)
            piece = lattice.piece.take(edge)
            node = lattice.source.take(edge)
            position = position - piece_lengths.take(piece)
            piece_by_start[position] = piece
            active = np.flatnonzero(node >= len(lattice.last_node))
            node = node.take(active)
            position = position.take(active)
            seeds = seeds.take(active)
        starts = np.flatnonzero(piece_by_start >= 0)
        return piece_by_start.take(starts), np.searchsorted(starts, bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes. Control pieces produce no output."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.weights)):
            raise ValueError("a piece id lies outside the vocabulary")
        data, piece_bounds = take_rows(*self._spelling, ids)
        decoded = ragged_to_arrow(data, piece_bounds[bounds])
        stripped = pc.binary_replace_slice(decoded, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self._prefix), stripped, decoded)

    def _filter_forward(self, data: np.ndarray, bounds: np.ndarray) -> _Lattice:
        """Sum the weights of all paths to each node, offset by offset, vectorised across chunks.

        Nodes are numbered by their offset in the chunk, then by descending chunk length, so the
        first nodes are the chunks' start nodes.
        """
        lengths = np.diff(bounds)
        by_length = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_bounds = lengths_to_bounds(level_sizes)
        offset = np.arange(len(level_sizes)).repeat(level_sizes)
        rank = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        first_edge, piece = self._edges(
            data, bounds[by_length].take(rank) + offset, offset
        )
        in_degree = np.diff(first_edge)
        start = offset.repeat(in_degree) - np.diff(self._spelling[1]).take(piece)
        source = (level_bounds.take(start) + rank.repeat(in_degree)).astype(np.int32)

        forward = np.zeros(level_bounds[-1])
        edge_probs = np.empty(len(piece), np.float32)
        for low, high in zip(level_bounds[1:-1].tolist(), level_bounds[2:].tolist()):
            edges = slice(first_edge[low], first_edge[high])
            edge_starts = first_edge[low:high] - edges.start
            counts = in_degree[low:high]
            path_scores = forward.take(source[edges]) + self.weights.take(piece[edges])
            forward[low:high] = np.logaddexp.reduceat(path_scores, edge_starts)
            edge_probs[edges] = path_scores - forward[low:high].repeat(counts)
        np.exp(edge_probs, out=edge_probs)
        # Each node's last edge absorbs any probability mass lost to rounding.
        edge_probs[first_edge[len(lengths) + 1 :] - 1] = np.inf
        last_node = np.empty(len(lengths), np.int32)
        last_node[by_length] = level_bounds[lengths[by_length]] + np.arange(
            len(lengths)
        )
        return _Lattice(
            last_node, first_edge.astype(np.int32), source, piece, edge_probs
        )

    def _edges(
        self, data: np.ndarray, position: np.ndarray, offset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the pieces that end at each node by traversing a trie of reversed pieces."""
        children, piece_by_state = self._trie
        in_degree = np.zeros(len(position), np.int16)
        matches = []
        node = np.flatnonzero(offset > 0)
        state, depth = np.zeros(len(node), np.int64), 0
        while len(node):
            depth += 1
            state = children.take(state * 256 + data.take(position.take(node) - depth))
            piece = piece_by_state.take(state)
            hits = np.flatnonzero(piece >= 0)
            end_node = node.take(hits)
            matches.append((end_node, in_degree.take(end_node), piece.take(hits)))
            in_degree[end_node] = matches[-1][1] + 1
            active = np.flatnonzero((state > 0) & (offset.take(node) > depth))
            node = node.take(active)
            state = state.take(active).astype(np.int64)
        first_edge = lengths_to_bounds(in_degree)
        pieces = np.empty(first_edge[-1], np.int32)
        for end_node, edge_offset, piece in matches:
            pieces[first_edge.take(end_node) + edge_offset] = piece
        return first_edge, pieces

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table (0 for no child) and each state's piece id (-1 for none)."""
        pieces = {
            bytes([byte]): piece for byte, piece in enumerate(self._byte_ids)
        } | self._pieces
        suffixes = sorted(
            {text[start:] for text in pieces for start in range(len(text) + 1)}
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        children = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        child_indices = [
            256 * states[suffix[1:]] + suffix[0] for suffix in suffixes[1:]
        ]
        children[child_indices] = np.arange(1, len(states))
        return children, np.array(
            [pieces.get(suffix, -1) for suffix in suffixes], np.int32
        )

    @cached_property
    def _spanned(self) -> np.ndarray:
        """A lookup table of whether each byte bigram occurs within any piece."""
        spanned = np.zeros(1 << 16, bool)
        spanned[
            [a << 8 | b for text in self._pieces for a, b in zip(text, text[1:])]
        ] = True
        return spanned


def _sample_edges(lattice: _Lattice, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Select an incoming edge for each node by inverse CDF sampling with its uniform draw."""
    edge = lattice.first_edge.take(node)
    draw = draw - lattice.chance.take(edge)
    pending = np.flatnonzero(draw >= 0)
    draw = draw.take(pending)
    while len(pending):
        next_edge = edge.take(pending) + 1
        edge[pending] = next_edge
        draw -= lattice.chance.take(next_edge)
        active = np.flatnonzero(draw >= 0)
        pending = pending.take(active)
        draw = draw.take(active)
    return edge
