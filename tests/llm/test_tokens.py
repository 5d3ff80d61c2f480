"""Tests that the caching encoder returns the same ids as the underlying tokenizer."""

import random
from itertools import pairwise

import pyarrow as pa
from tokenizers import Tokenizer

from gaugehouse.llm import tokens
from gaugehouse.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \n\t\r.,!'-sa1Z<é水\u00a0\u2028\u3000\x1c\x85",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder: TokenEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_text_splitting_preserves_token_ids(bpe_path, token_ids):
    rng = random.Random(0)
    encoder = TokenEncoder(bpe_path)
    for _ in range(4):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
        ]
        assert encode_texts(encoder, texts + EDGE_CASE_TEXTS) == list(
            map(token_ids, texts + EDGE_CASE_TEXTS)
        )


def test_cache_reset_preserves_token_ids(bpe_path, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 100)
    encoder = TokenEncoder(bpe_path)
    for texts in (
        [generate_text(1, 200)],
        [None],
        [generate_text(2, 200), generate_text(1, 200)],
        [],
    ):
        assert encode_texts(encoder, texts) == list(map(token_ids, texts))


def test_other_tokenizers_encode_texts_without_splitting():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(TokenEncoder(path, end_id=9), EDGE_CASE_TEXTS) == expected
