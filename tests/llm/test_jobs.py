"""Tests for the corpus jobs on the sample datasets and through the CLI."""

import zlib

import numpy as np

from gaugehouse.cli import main
from gaugehouse.llm import jobs
from tests.builders import read_rows


def test_cli_writes_job_output(spark, small_sample, target):
    options = [
        "--source",
        small_sample,
        "--shards",
        "3",
        "--output",
        f"{target}/list.parquet",
    ]
    assert main(["shuffled_shards", *options], jobs.JOBS) == 0
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_sample, "documents")
    }
    actual = {
        row["doc_id"]: (row["size"], row["text_crc32"])
        for row in read_rows(target, "list")
    }
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_holdout_split_uses_crc32_of_doc_id(spark):
    docs_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [None, *range(-50, 50)]], "doc_id long"
    )
    held_out = [row[0] for row in docs_df.select(jobs.is_held_out(7)).collect()]
    assert held_out == [
        False,
        *(zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(-50, 50)),
    ]


def test_recall_on_sample_embeddings(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores)[:, :20]
    actual = jobs.embedding_neighbours(spark, sample).collect()
    assert len(actual) == 20 * len(vectors[::20])
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual]) >= 0.9
    )
