"""Shared tokenizer and Spark config fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from gaugehouse.llm import jobs
from gaugehouse.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    """Path to the byte-level BPE tokenizer file."""
    return resolve_tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def token_ids(bpe_path):
    """Return a reference encoder that tokenizes one text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins and single-task execution to get the plans used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.gaugehouse.broadcastLimitBytes", "0")
    configure("spark.gaugehouse.singleTaskLimitBytes", "0")
