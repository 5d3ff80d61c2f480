"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugehouse.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_quality import make_labelled_rows


def write_corpus(
    spark, corpus_dir: str, rows: list[tuple], labels: list[tuple]
) -> None:
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")


def test_removes_low_quality_documents_duplicates_and_pii(spark, target, token_ids):
    labelled_rows = make_labelled_rows(range(200), "north")
    long_text = generate_text(900, 20_000)
    # The email address is synthetic.
    pii_text = f"{generate_text(901, 80)} someone@mail.example {generate_text(902, 80)}"
    rows = [row[:2] for row in labelled_rows] + list(enumerate(EDGE_CASE_TEXTS, 2000))
    rows += [
        (900, long_text),
        (901, long_text + " Kari."),
        (902, pii_text, None),
        (902, pii_text, None),
    ]
    write_corpus(
        spark, target, rows, [(doc_id, label) for doc_id, _, label in labelled_rows]
    )

    packed_ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, target).filter("doc_id < 2000").collect()
    ):
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {doc_id: text for doc_id, text, label in labelled_rows if label}
    expected |= {
        900: long_text,
        902: pii_text.replace("someone@mail.example", "[EMAIL]"),
    }
    assert packed_ids == {doc_id: token_ids(text) for doc_id, text in expected.items()}


def test_redaction_updates_n_chars_and_evaluates_each_regex_once(spark):
    docs = spark.createDataFrame(
        [("é a@b.c", 7), (None, 3)], "text string, n_chars long"
    )
    redacted_df = corpus_pipeline.redact(spark, docs, "unused")
    assert redacted_df.dtypes == docs.dtypes
    assert redacted_df.collect() == [("é [EMAIL]", 9), (None, 3)]
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == len(
        pii.CORE_RECOGNIZERS + pii.EXTENDED_RECOGNIZERS
    )


def test_empty_corpus_produces_no_sequences(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).count() == 0


def test_resumes_from_failed_stage(spark, target, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("cut short").cast("string"))

    def run_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(spark, target, f"{target}/stages")

    # The email address is synthetic.
    write_corpus(spark, target, [(1, "to a@b.example")], [])
    with pytest.raises(Exception, match="cut short"):
        run_stages(corpus_pipeline.redact, failing_stage)
    resumed_df = run_stages(failing_stage, lambda spark, docs, sf_dir: docs)
    assert resumed_df.select("doc_id", "text").collect() == [(1, "to [EMAIL]")]
