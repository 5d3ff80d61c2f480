"""Tests that fingerprints depend only on the paragraph multiset and update incrementally."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from gaugehouse.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_similarity,
    remove,
    with_fingerprints,
)
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text


def make_numbered_lines(start: int, stop: int) -> str:
    return "\n".join(f"line {number}" for number in range(start, stop))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = ["a\nb", "b\r\n\na\n", "a\nb\nb", "ab", "A\nb", "a\n" * 65_536]
    result_df = with_fingerprints(
        make_documents_df(spark, [*make_edge_case_rows(), *enumerate(texts)])
    )
    rows = result_df.collect()
    assert all(re.fullmatch("[0-9a-f]{512}", row.fingerprint) for row in rows)
    assert {row.fingerprint for row in rows if not row.text} == {"0" * 512}
    fingerprinted = [
        (row.fingerprint, Counter(re.findall("[^\r\n]+", row.text or "")))
        for row in rows
    ]
    for left, right in combinations(fingerprinted, 2):
        assert (left[0] == right[0]) == (left[1] == right[1])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert with_fingerprints(make_documents_df(spark, [])).count() == 0


def test_fingerprints_update_incrementally_on_insert_and_delete(spark):
    rows = [
        (generate_text(seed, 400), generate_text(seed % 3, 90 * seed))
        for seed in range(6)
    ]
    old = fingerprint(F.col("old"))
    delta = fingerprint(F.col("part"))
    new = fingerprint(F.concat_ws("\n", "part", "old"))
    propagates_null = add_fingerprints(old, F.lit(None).cast("string")).isNull()
    invariants = (
        add_fingerprints(old, delta) == new,
        remove(new, delta) == old,
        propagates_null,
    )
    assert all(
        map(
            all,
            spark.createDataFrame(rows, ["old", "part"]).select(*invariants).collect(),
        )
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = np.array([0, 1, 10, 30, 60, 100])
    rows = [
        (make_numbered_lines(0, 100), make_numbered_lines(shift, shift + 100))
        for shift in shifts
    ]
    rows += [("", None), ("", "a")]
    similarity = estimate_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    *estimates, both_empty, one_empty = (
        row[0] for row in pairs_df.select(similarity).collect()
    )
    np.testing.assert_allclose(estimates, (100 - shifts) / (100 + shifts), atol=0.15)
    assert (estimates[0], both_empty, one_empty) == (1, 1, 0) and estimates[1] < 1
