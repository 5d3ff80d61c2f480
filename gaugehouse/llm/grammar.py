"""Re-Pair grammar compression of token ids, and its file format.

A file consists of a header and eight little-endian arrays::

    header       magic "REPAIR01", symbol width in bytes, and the length of each array (uint64)
    terminals    uint32   the token id of each terminal symbol
    rules        symbol   the two previously defined symbols each nonterminal expands to
    lengths      uint32   the number of token ids each symbol expands to
    sequence     symbol   the compressed token ids
    marks        int64    seek index: the token offset of every 256th symbol of the sequence
    doc_ids      int64    the document ids, in file order
    has_id       uint8    validity mask: 0 for a document with a null id
    doc_bounds   int64    each document's start offset, followed by the last one's end offset
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import lengths_to_bounds, run_bounds, take_rows
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE

_MAGIC = b"REPAIR01"
_HEADER_FORMAT = "<8s9Q"
_INDEX_INTERVAL = 256
# A rule takes as much space as four symbols, so replacing rarer pairs would make the file larger.
_MIN_PAIR_COUNT = 5
_FIRST_ROUND_RULES = 512
_HASH_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Terminals are numbered first, followed by one nonterminal per rule."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, sequence: np.ndarray) -> np.ndarray:
        """Decode a sequence of symbols into token ids."""
        is_used = np.bincount(sequence, minlength=len(self.lengths)) > 0
        bounds = lengths_to_bounds(np.where(is_used, self.lengths, 0))
        expansions = np.empty(bounds[-1], TOKEN_ID_DTYPE)
        symbols = np.flatnonzero(is_used)
        offsets = bounds[:-1][is_used]
        while len(symbols):
            is_terminal = symbols < len(self.terminals)
            expansions[offsets[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - len(self.terminals)].T
            offsets = np.concatenate(
                [offsets[~is_terminal], offsets[~is_terminal] + self.lengths[left]]
            )
            symbols = np.concatenate([left, right]).astype(np.int64)
        return take_rows(expansions, bounds, sequence)[0]


def compress(
    token_ids: np.ndarray, max_rules: int, rounds: int
) -> tuple[Grammar, np.ndarray]:
    """Replace frequent pairs with nonterminals and return the grammar and compressed sequence.

    Classic Re-Pair recounts pairs after every rule. Here each round creates rules for many of the
    most frequent pairs at once, and overlaps are resolved in favour of the more frequent pair.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    symbol_dtype = np.uint16 if len(terminals) + max_rules < 1 << 16 else np.uint32
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), np.uint32)
    for round_idx in range(rounds):
        rule_budget = -((len(rules) - max_rules) // (rounds - round_idx))
        positions, ranks = _find_frequent_pairs(
            sequence, min(_FIRST_ROUND_RULES * 4**round_idx, rule_budget)
        )
        if not len(positions):
            break
        position_by_rank = np.full(int(ranks.max()) + 1, -1)
        position_by_rank[ranks] = positions
        symbol_by_rank = (len(lengths) - 1 + np.cumsum(position_by_rank >= 0)).astype(
            symbol_dtype
        )
        new_rules = sequence[position_by_rank[position_by_rank >= 0, None] + [0, 1]]
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        sequence[positions] = symbol_by_rank.take(ranks)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.take(np.flatnonzero(keep_mask))
    return Grammar(terminals, rules, lengths), sequence


def _find_frequent_pairs(
    sequence: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of the most frequent pairs, and the pair's rank at each."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    sorted_pairs = np.sort(pairs)
    # A pair with n occurrences appears n - _MIN_PAIR_COUNT + 1 times in `frequent_pairs`, so
    # pairs too rare to justify a rule drop out.
    shifted_pairs = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    frequent_pairs = shifted_pairs[shifted_pairs == sorted_pairs[: len(shifted_pairs)]]
    bounds = run_bounds(frequent_pairs)
    top_indices = np.argsort(-np.diff(bounds), kind="stable")[:limit]
    ranks = _lookup_pair_ranks(pairs, frequent_pairs[bounds[top_indices[::-1]]])

    # In a run such as "aaaa" a pair overlaps itself, so skip every second position.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    runs = run_bounds(repeats - np.arange(len(repeats)))
    ranks[repeats[(repeats - repeats[runs[:-1]].repeat(np.diff(runs))) % 2 == 0]] = 0
    is_selected = ranks > 0
    is_selected[1:] &= ranks[1:] > ranks[:-1]
    is_selected[:-1] &= ranks[:-1] > ranks[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions)


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``candidates``, or 0 if it is not found.

    When two candidates collide in the hash table, the rarer one is deferred to the next round.
    """
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)
    hash_table = np.zeros(1 << _HASH_SLOT_BITS, np.min_scalar_type(len(candidates)))
    hash_table[candidates * multiplier >> (bits - _HASH_SLOT_BITS)] = np.arange(
        1, len(candidates) + 1
    )
    ranks = hash_table.take(pairs * multiplier >> (bits - _HASH_SLOT_BITS))
    return ranks * (np.insert(candidates, 0, 0).take(ranks) == pairs)


def _section_dtypes(symbol_bytes: int) -> dict[str, np.dtype]:
    symbol_dtype = f"<u{symbol_bytes}"
    dtypes = {
        "terminals": "<u4",
        "rules": symbol_dtype,
        "lengths": "<u4",
        "sequence": symbol_dtype,
    }
    dtypes |= {"marks": "<i8", "doc_ids": "<i8", "has_id": "u1", "doc_bounds": "<i8"}
    return {name: np.dtype(dtype) for name, dtype in dtypes.items()}


def file_bytes(
    grammar: Grammar, sequence: np.ndarray, doc_ids: pa.Array, doc_bounds: np.ndarray
) -> bytes:
    """Serialize a compressed batch of documents to the grammar file format."""
    sections = {
        "terminals": grammar.terminals,
        "rules": grammar.rules.ravel(),
        "lengths": grammar.lengths,
        "sequence": sequence,
        "marks": lengths_to_bounds(grammar.lengths.take(sequence))[:-1:_INDEX_INTERVAL],
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "has_id": doc_ids.is_valid().to_numpy(False),
        "doc_bounds": doc_bounds,
    }
    dtypes = _section_dtypes(sequence.itemsize)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, sequence.itemsize, *map(len, sections.values())
    )
    return header + b"".join(
        sections[name].astype(dtype).tobytes() for name, dtype in dtypes.items()
    )


class GrammarFile:
    """Random-access reader. Loads the grammar and index up front, and the sequence on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header_bytes = struct.calcsize(_HEADER_FORMAT)
        magic, symbol_bytes, *counts = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_bytes, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a Re-Pair token file")
        self._types = _section_dtypes(symbol_bytes)
        sizes = [
            count * dtype.itemsize for count, dtype in zip(counts, self._types.values())
        ]
        if file.size() != header_bytes + sum(sizes):
            raise ValueError("the token file is not as long as its header says")
        self._counts = dict(zip(self._types, counts))
        self._offsets = dict(zip(self._types, header_bytes + lengths_to_bounds(sizes)))
        self._marks = self._read("marks")
        rules = self._read("rules").reshape(-1, 2)
        self.grammar = Grammar(self._read("terminals"), rules, self._read("lengths"))
        self.doc_ids = pa.array(self._read("doc_ids"), mask=self._read("has_id") == 0)
        self.doc_bounds = self._read("doc_bounds")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in the range ``[start, stop)``."""
        start_block = np.searchsorted(self._marks, start, "right") - 1
        stop_block = np.searchsorted(self._marks, stop)
        ids = self.grammar.expand(
            self._read(
                "sequence", start_block * _INDEX_INTERVAL, stop_block * _INDEX_INTERVAL
            )
        )
        return ids[start - self._marks[start_block] : stop - self._marks[start_block]]

    def _read(
        self, section: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        dtype = self._types[section]
        count = self._counts[section]
        size = ((count if stop is None else min(stop, count)) - start) * dtype.itemsize
        offset = self._offsets[section] + start * dtype.itemsize
        return np.frombuffer(self._file.read_at(size, offset), dtype)
