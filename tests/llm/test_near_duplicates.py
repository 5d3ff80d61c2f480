"""Tests that the LSH forest finds the same connected components as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm import near_duplicates
from gaugehouse.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
    region_bounds,
)
from gaugehouse.llm.shingles import Similarity, minhash
from tests.llm.corpus import make_edge_case_rows, make_documents_df, split_words


def brute_force_near_duplicates(rows: list[tuple], width: int) -> Counter:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        [key for key in shingles if key is not None and shingles[key]], 2
    ):
        is_similar = 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        )
        if is_similar and components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return Counter(
        (key, len(shingles[key]), component_ids[key], key == component_ids[key])
        for key, *_ in rows
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_minhash_approximates_jaccard_similarity():
    texts = pa.array(
        [make_numbered_words("w", 0, 300), None, make_numbered_words("w", 100, 400)]
    )
    first, _, second = minhash(*Similarity(width=1).sets(texts), 4000)
    assert np.mean(first == second) == pytest.approx(0.5, abs=0.03)


def test_only_oversized_regions_are_split():
    common_prefix_lengths = np.array([5, 5, 2, 9, 9, 6, 9, 9, 9, 4])
    assert region_bounds(
        common_prefix_lengths, min_depth=5, region_size=8
    ).tolist() == [0, 3, 10, 11]
    assert region_bounds(
        common_prefix_lengths, min_depth=5, region_size=4
    ).tolist() == [0, 3, 6, 10, 11]


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    texts = [make_numbered_words("at", 0, 81), make_numbered_words("at", 0, 101)]
    texts += [
        make_numbered_words("below", 0, 80),
        make_numbered_words("below", 0, 101),
        "ONE",
        "one one",
        "É",
        "é",
    ]
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(20)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    actual = find_near_duplicates(
        make_documents_df(spark, rows), Similarity(width=2)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, 2)
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert (component_ids[1001], component_ids[1003], component_ids[1027]) == (
        1000,
        1003,
        1008,
    )


def test_dense_clusters_match_brute_force_with_small_regions_and_tiles(
    spark, no_broadcasts
):
    rng = random.Random(0)
    original = make_numbered_words("w", 0, 100)
    template = make_numbered_words("p", 0, 80)
    texts = [original] * 150 + [
        apply_random_edits(original, rng.randint(1, 8), rng) for _ in range(300)
    ]
    texts += [
        f"{template} {make_numbered_words(f'own{i}-', 0, rng.randint(6, 30))}"
        for i in range(150)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    forest_config = LshForestConfig(region_size=4, tile_shingles=30_000)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), Similarity(width=2), forest_config
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        rows, 2
    )


def test_clusters_sharing_an_original_or_template_skip_tiled_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    original = make_numbered_words("w", 0, 100)
    template = make_numbered_words("p", 0, 85)
    texts = [
        apply_random_edits(original, rng.randint(4, 8), rng) for _ in range(300)
    ] + [original]
    texts += [
        f"{template} {make_numbered_words(f'own{i}-', 0, 15)}" for i in range(200)
    ]
    rows = list(enumerate(texts))
    candidate_counts = []
    real_confirm = near_duplicates._confirm

    def spy_confirm(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return real_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        Similarity(width=2),
        LshForestConfig(region_size=8),
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        rows, 2
    )
    assert candidate_counts[0] < 3 * len(rows) and candidate_counts[1] == 0


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), *[(-999, "a repeated row")] * 3]
    )
    canonical_ids = {
        row[0] for row in brute_force_near_duplicates(docs_df.collect(), 5) if row[3]
    }
    expected = {row for row in docs_df.collect() if row.doc_id in canonical_ids}
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(expected)


def test_deduplication_keeps_distinct_texts_with_same_doc_id(spark):
    rows = [(1, "a text"), (1, "another text"), (1, None), (2, "a third")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, *rows, (3, "another text")])
    )
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(rows)


def test_handles_empty_input_and_rejects_low_recall_config(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
    assert LshForestConfig().miss_chance(0.8) < 2e-6
    with pytest.raises(ValueError, match="miss links"):
        find_near_duplicates(make_documents_df(spark, []), Similarity(percent=40))
