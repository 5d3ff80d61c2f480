"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All stages but the last preserve the input columns. Each stage's output is written to storage
before the next stage reads it, so losing an executor only reruns its in-flight tasks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.llm import jobs
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.packing import pack_mixture
from gaugehouse.llm.pii import redact_documents
from gaugehouse.llm.quality import filter_by_quality
from gaugehouse.llm.tokens import resolve_tokenizer_path
from gaugehouse.sources.folders import Folder, publishing
from gaugehouse.sources.workspace import new_work_folder

logger = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts score the same as text with no known n-grams. Identical texts get
    identical scores.
    """
    return filter_by_quality(docs, jobs.train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% or more 5-word shingle overlap).

    Duplicate rows are reduced to one. Texts with no words and rows with a null id are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted rows.

    All other rows, including those with null text, are unchanged.
    """
    return redact_documents(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids.

    Every row is packed; null or empty text contributes only the end-of-text token.
    """
    return jobs.with_checksums(
        pack_mixture(docs, resolve_tokenizer_path(jobs.BYTE_BPE_FILE))
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's stored output.

    Each output is published to ``<target>/<stage>.parquet`` only once it is complete. Rerunning
    with the same ``target`` resumes an interrupted run, so each corpus needs its own target.
    """
    target = target or new_work_folder(spark, "pipeline")
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        if Folder(spark, target).has(f"{name}.parquet"):
            logger.info("%s is stored already", name)
        else:
            with publishing(spark, target) as staging_dir:
                result = stage(spark, docs, sf_dir)
                result.write.parquet(
                    f"{staging_dir}/{name}.parquet", compression="zstd"
                )
        docs = jobs.read_table(spark, target, name)
    return docs
