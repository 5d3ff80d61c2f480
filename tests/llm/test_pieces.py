"""Tests for segmentation sampling: distribution, reproducibility and round-trip decoding."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gaugehouse.llm import jobs
from gaugehouse.llm.lattice import PieceModel
from gaugehouse.llm.pieces import decode_pieces, sample_pieces
from gaugehouse.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, make_documents_df


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> list[tuple]:
    prefixes = [
        (processor.piece_to_id(text[:end]), end) for end in range(1, len(text) + 1)
    ]
    return [
        (piece, *rest)
        for piece, end in prefixes
        if not processor.is_unknown(piece)
        for rest in (
            enumerate_segmentations(processor, text[end:]) if text[end:] else [()]
        )
    ]


@pytest.mark.parametrize("alpha", [0, 0.2, 30])
def test_samples_match_enumerated_distribution(path, processor, alpha):
    model = PieceModel(path, alpha)
    num_samples = 60_000
    ids, offsets = model.sample(
        pa.array(["rain été"] * num_samples), np.arange(num_samples)
    )
    counts = Counter(
        tuple(ids[start:stop].tolist()) for start, stop in pairwise(offsets)
    )
    paths = enumerate_segmentations(processor, "▁rain▁été")
    weights = np.array([model.weights[list(pieces)].sum() for pieces in paths])
    expected = np.exp(weights - np.logaddexp.reduce(weights)) * num_samples
    assert set(counts) <= set(paths) and len(paths) > 50
    assert (
        abs([counts[pieces] for pieces in paths] - expected) <= 4.5 * expected**0.5 + 1
    ).all()


def test_sampled_pieces_decode_to_original_text(spark, path, processor):
    sampled_df = sample_pieces(make_documents_df(spark, make_edge_case_rows()), path)
    rows = decode_pieces(sampled_df, path, "decoded").collect()
    assert [row.decoded for row in rows] == [row[1] for row in make_edge_case_rows()]
    for row in rows:
        if row.text is None:
            assert row.ids is None and row.lossless
        else:
            assert processor.decode(row.ids) == row.text and row.lossless


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, path):
    def sample_ids(docs, seed):
        return {
            row.doc_id: row.ids
            for row in sample_pieces(docs, path, seed=seed).collect()
        }

    duplicate_texts = [(1000, "river " * 300), (1001, "river " * 300)]
    docs = make_documents_df(spark, [*make_edge_case_rows(), *duplicate_texts])
    baseline = sample_ids(docs, 0)
    assert baseline == sample_ids(docs.repartition(7), 0) != sample_ids(docs, 1)
    assert baseline[1000] != baseline[1001] and len(set(baseline[1000])) > 2


def test_handles_empty_input_and_special_or_invalid_ids(spark, path, processor):
    assert (
        decode_pieces(sample_pieces(make_documents_df(spark, []), path), path).count()
        == 0
    )
    assert sample_pieces(make_documents_df(spark, [(1, "")]), path).first().ids == []
    id_rows = [
        ([1, None, processor.piece_to_id("▁a"), 2],),
        ([processor.piece_to_id("<0xC3>")],),
    ]
    decoded_df = decode_pieces(spark.createDataFrame(id_rows, "ids array<long>"), path)
    assert [row.text for row in decoded_df.collect()] == ["a", "�"]
    with pytest.raises(ValueError, match="vocabulary"):
        PieceModel(path).decode(np.array([32_000]), np.array([0, 1]))
