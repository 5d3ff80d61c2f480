"""Tests that Re-Pair token files round-trip token ids for both full and range reads."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm.grammar import GrammarFile, compress, file_bytes
from gaugehouse.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from tests.llm.corpus import make_edge_case_rows, make_documents_df

RNG = np.random.default_rng(0)
SEQUENCES = {
    "single": np.array([5]),
    "short": np.array([1, 2, 1]),
    "run": np.full(1001, 3),
    "cycle": np.tile([4, 5, 6], 700),
    "noise": RNG.integers(0, 4, 9000),
    "wide": np.concatenate([RNG.permutation(70_000), np.tile([69_999, 8], 50)]),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_any_range_decodes_to_original_ids(name):
    ids = SEQUENCES[name]
    grammar, sequence = compress(ids, max_rules=200, rounds=6)
    assert len(grammar.rules) <= 200 and grammar.lengths[sequence].sum() == len(ids)
    content = file_bytes(grammar, sequence, pa.array([1]), np.array([0, len(ids)]))
    file = GrammarFile(pa.BufferReader(content))
    ranges = np.sort(np.random.default_rng(1).integers(0, len(ids) + 1, (40, 2)))
    for start, stop in [(0, len(ids)), *ranges]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="as long as"):
        GrammarFile(pa.BufferReader(content[:-1]))


def test_compress_replaces_most_frequent_pair_and_nests_rules():
    ids = np.array([1, 2, 3] * 6 + [2, 3] * 2)
    grammar, _ = compress(ids, max_rules=10, rounds=1)
    assert grammar.terminals[grammar.rules].tolist() == [[2, 3]]
    grammar, sequence = compress(SEQUENCES["run"], max_rules=10, rounds=6)
    assert grammar.lengths.tolist() == [1, 2, 4, 8, 16, 32, 64] and len(sequence) == 18


def test_store_round_trips_corpus_in_doc_id_order(spark, bpe_path, token_ids, target):
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0]))
    docs = make_documents_df(spark, make_edge_case_rows())
    manifest = write_token_files(docs, target, bpe_path, shard_tokens=3000).collect()
    # Simulate a partial file left behind by a failed task.
    Path(target, "shards", "from-0-abandoned.repair").write_bytes(b"REPA")
    stream = []
    stored_rows = read_token_files(spark, target).orderBy("start").collect()
    for document, (doc_id, text, _) in zip(stored_rows, rows, strict=True):
        ids = token_ids(text)
        assert tuple(document) == (
            doc_id,
            len(stream),
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        stream += ids
    assert len(manifest) > 5 and sum(shard.n_bytes for shard in manifest) < 2 * len(
        stream
    )

    boundary = sorted(shard.start for shard in manifest)[2]
    valid_ranges = [
        (0, 1),
        (boundary - 5, 9000),
        (boundary, 2),
        (len(stream) - 3, 10),
        (0, 1),
    ]
    invalid_ranges = [(len(stream), 4), (5, 0), (None, 3), (7, None)]
    ranges_df = spark.createDataFrame(
        valid_ranges + invalid_ranges, "start long, length long"
    )
    assert sorted(read_token_ranges(ranges_df, target).collect()) == [
        (start, length, np.array(stream[start : start + length], "<u4").tobytes())
        for start, length in sorted(set(valid_ranges))
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, target, bpe_path)


def test_empty_input_produces_empty_store(spark, bpe_path, target):
    assert (
        write_token_files(make_documents_df(spark, []), target, bpe_path).count() == 0
    )
    assert read_token_files(spark, target).count() == 0
