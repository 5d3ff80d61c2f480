"""Tests that packing keeps every token, fills windows and matches sequential deficit round-robin."""

import random
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest

from gaugehouse.llm.packing import DeficitSchedule, assemble_sequences, pack_mixture
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text


def simulate_round_robin(
    sizes: list[int], weights: list[float], window: int, min_turn: int
) -> list[int]:
    """Simulate deficit round-robin and return the queue index of each token in output order."""
    scale = 1 << 16
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    emitted = []
    while any(remaining):
        shares = [weight * (backlog > 0) for weight, backlog in zip(weights, remaining)]
        shares = shares if any(shares) else [backlog > 0 for backlog in remaining]
        for queue, share in enumerate(shares):
            packet_size = (
                min_turn if weights[queue] * window < min_turn * sum(weights) else 1
            )
            deficits[queue] += ceil(share / sum(shares) * window * scale)
            while remaining[queue] and deficits[queue] >= packet_size * scale:
                emitted += [queue] * min(packet_size, remaining[queue])
                remaining[queue] -= min(packet_size, remaining[queue])
                deficits[queue] -= packet_size * scale
    return emitted


@pytest.mark.parametrize("seed", range(25))
def test_schedule_matches_sequential_round_robin(seed):
    rng = random.Random(seed)
    queues = [
        [rng.randint(1, 90) for _ in range(rng.randrange(6))] for _ in range(4)
    ] + [[33]]
    weights = [rng.choice([0, 1, 2, 7, 400]) for _ in queues]
    window = rng.choice([1, 16, 50])
    min_turn = rng.choice([1, 5])
    sizes = list(map(sum, queues))
    lengths = np.concatenate(queues).astype(int)
    queue_by_doc = np.repeat(range(5), list(map(len, queues)))
    schedule = DeficitSchedule(sizes, weights, window, min_turn)
    queue_by_position = np.full(lengths.sum(), -1)
    for doc, position, length in zip(
        *schedule.place(lengths.cumsum() - lengths, lengths)
    ):
        assert 0 < length <= window - position % window
        queue_by_position[position : position + length] = queue_by_doc[doc]
    assert queue_by_position.tolist() == simulate_round_robin(
        sizes, weights, window, min_turn
    )


def test_small_source_is_spread_across_large_corpus_in_min_turn_chunks():
    sizes = [4 * 10**13, 10**6]
    schedule = DeficitSchedule(sizes, sizes, window=1024, min_turn=8)
    _, positions, lengths = schedule.place(np.array([sizes[0] + 4]), np.array([80_000]))
    assert lengths.sum() == 80_000 and len(lengths) < 10_200 and np.median(lengths) == 8
    assert np.median(np.diff(positions)) > 10**8


def test_every_token_is_packed_exactly_once_without_gaps(spark, bpe_path, token_ids):
    rows = make_edge_case_rows()
    packed_df = pack_mixture(
        make_documents_df(spark, rows), bpe_path, 256, max_queues=2
    )
    expected = {doc_id: token_ids(text) for doc_id, text, _ in rows}
    coverage, token_stream = Counter(), []
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        ids, positions = expected[segment.doc_id], range(
            segment.start, segment.start + segment.length
        )
        assert np.frombuffer(segment.ids, "<u4").tolist() == [
            ids[position] for position in positions
        ]
        assert (
            segment.doc_tokens == len(ids)
            and 0 < segment.length <= 256 - segment.offset
        )
        assert segment.sequence_id * 256 + segment.offset == len(token_stream)
        coverage.update((segment.doc_id, position) for position in positions)
        token_stream += ids[positions.start : positions.stop]
    assert coverage == Counter(
        (row[0], i) for row in rows for i in range(len(expected[row[0]]))
    )

    sequences = (
        assemble_sequences(packed_df, 256, pad_id=7).orderBy("sequence_id").collect()
    )
    padded_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert padded_ids == token_stream + [7] * (-len(token_stream) % 256)


def test_windows_match_mixture_weights_regardless_of_partitioning(
    spark, bpe_path, no_broadcasts
):
    sources = ["web", "books", "code", "other"]
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 60), sources[i % 4]) for i in range(120)]
    )
    weights = {"web": 0.55, "books": 0.333, "code": 0.117}
    segments = sorted(pack_mixture(docs_df, bpe_path, 128, weights).collect())
    assert segments == sorted(
        pack_mixture(docs_df.repartition(5), bpe_path, 128, weights).collect()
    )

    token_counts = defaultdict(Counter)
    for segment in segments:
        token_counts[segment.source][segment.sequence_id] += segment.length
    num_mixed_windows = max(token_counts["web"]) - 1
    assert num_mixed_windows > 30 and min(token_counts["other"]) >= max(
        token_counts["code"]
    )
    for source, weight in weights.items():
        deviations = [
            token_counts[source][window] - 128 * weight
            for window in range(num_mixed_windows)
        ]
        assert np.abs(deviations).max() < 3 and np.abs(np.cumsum(deviations)).max() < 3


def test_empty_input_produces_no_sequences(spark, bpe_path):
    assert (
        assemble_sequences(pack_mixture(make_documents_df(spark, []), bpe_path)).count()
        == 0
    )
