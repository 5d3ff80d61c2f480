"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    ragged_to_arrow,
    lookup_indices,
    slice_by_bytes,
    take_rows,
    arrow_to_ragged,
)

# Operators return token ids as binary values packed with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
_MEMO_BYTES = 48 << 20
_ENCODE_CALL_BYTES = 1 << 19
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class TokenEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` plus an end id.

    Byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore split into
    chunks at positions guaranteed to be such boundaries, and only chunks missing from a bounded
    cache are sent to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, path: str, end_id: int = 0):
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._splits_words = _is_plain_byte_level(config)
        self._spaces = _byte_mask(b" \n")
        self._letters = _byte_mask(string.ascii_letters.encode())
        self._marks = _byte_mask(b'!"#$%&()*+,-./') & ~_byte_mask(
            b"".join(added_tokens)
        )
        self._word_starts = ~_byte_mask(
            bytes(range(33))
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        vocab = Tokenizer.from_str(self._definition).get_vocab()
        self._token_bytes = np.zeros(max(end_id, *vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[[vocab[token.decode()] for token in added_tokens]] = list(
            map(len, added_tokens)
        )
        self.dtype = (
            np.dtype("<u2") if len(self._token_bytes) <= 1 << 16 else TOKEN_ID_DTYPE
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. Null texts are treated as empty."""
        data, bounds = arrow_to_ragged(texts)
        split_points = self._cuts(data, bounds)
        chunks = ragged_to_arrow(data, split_points).dictionary_encode()
        cache_rows = self._memo_rows(chunks.dictionary).take(chunks.indices.to_numpy())
        ids, chunk_bounds = take_rows(self._ids, self._bounds, cache_rows)
        id_bounds = chunk_bounds[np.searchsorted(split_points, bounds)]
        return np.insert(ids, id_bounds[1:], self._end_id), id_bounds + np.arange(
            len(bounds)
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find split points before a word's leading space and between a letter and punctuation."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            candidates = np.flatnonzero(data[1:-1] < ord("0"))
            previous, current, following = (
                data[shift:].take(candidates) for shift in range(3)
            )
            ends_word = self._marks.take(current) & self._letters.take(previous)
            is_split[candidates + 1] = self._opens_word(current, following) | ends_word
            # Don't split at a text's last byte: its lookahead byte belongs to the next text.
            is_split[bounds - 1] = False
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _memo_rows(self, chunks: pa.Array) -> np.ndarray:
        if self._chunks.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMO_BYTES:
            self._forget()
        cache_rows = lookup_indices(self._chunks, chunks)
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._chunks) + np.arange(len(misses))
        uncached = chunks.take(misses)
        encoded = [
            self._encode_chunks(uncached[part])
            for part in slice_by_bytes(uncached, _ENCODE_CALL_BYTES)
        ]
        ids, lengths = zip((self._ids, np.diff(self._bounds)), *encoded)
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_bounds(
            np.concatenate(lengths)
        )
        return cache_rows

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' token ids and the token count of each chunk.

        A chunk that starts a word encodes the same regardless of what precedes it, so it is
        appended to the previous chunk, which halves tokenization time. Chunk boundaries are then
        recovered from the tokens' byte lengths.
        """
        data, bounds = arrow_to_ragged(chunks)
        is_appended = np.zeros(len(bounds), bool)
        if self._splits_words:
            first = data[bounds[1:-1]]
            second = data.take(bounds[1:-1] + 1, mode="clip")
            is_appended[1:-1] = self._opens_word(first, second) & (
                np.diff(bounds[1:]) > 1
            )
        strings = (
            ragged_to_arrow(data, bounds[~is_appended]).cast(pa.string()).to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        if not self._splits_words:
            return ids, np.array([len(encoding) for encoding in encodings])
        return ids, np.diff(
            np.searchsorted(lengths_to_bounds(self._token_bytes.take(ids)), bounds)
        )

    def _opens_word(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._spaces.take(first) & self._word_starts.take(second)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, self.dtype), np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["type"] == "BPE"
        and all(char in config["model"]["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
