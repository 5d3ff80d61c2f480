"""Jobs that run the corpus operators on a directory of tables, with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``embeddings`` (``vec_id``, ``embedding``), each as ``<table>.parquet``.

Jobs that fit a model save it to the ``save_model`` directory, if given. If ``model`` is given, they
load the model from that directory and skip fitting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm import pii
from gaugehouse.llm.columns import let
from gaugehouse.llm.fingerprints import with_fingerprints
from gaugehouse.llm.language_model import LanguageModel, fit_language_model
from gaugehouse.llm.near_duplicates import find_near_duplicates
from gaugehouse.llm.packing import pack_mixture
from gaugehouse.llm.pieces import sample_pieces
from gaugehouse.llm.quality import DEFAULT_THRESHOLD, QualityModel, fit_quality_model
from gaugehouse.llm.sharding import write_shards
from gaugehouse.llm.shingles import Similarity
from gaugehouse.llm.token_files import read_token_files, write_token_files
from gaugehouse.llm.tokens import resolve_tokenizer_path
from gaugehouse.llm.vector_search import VectorIndex, build_index
from gaugehouse.sources.workspace import new_work_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
_HELD_OUT_FOLD = 2
_QUALITY_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return a predicate that holds out one of ``num_folds`` folds, by CRC32 of ``doc_id``."""
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def packed_pieces(
    spark: SparkSession, source: str, window: int = 1024, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences that match the corpus mixture; return a row per piece."""
    pieces_df = pack_mixture(
        read_table(spark, source),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers),
        window,
    )
    return with_checksums(pieces_df).drop("ids")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids, so that a loader can verify them."""
    trailing_cols = "doc_tokens", "sequence_id", "offset", "source", "ids"
    return pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *trailing_cols
    )


def language_model_scores(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Train a recurrent language model on six sevenths of the documents and score them all."""
    docs_df = read_table(spark, source)
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    train_df = docs_df.filter(~held_out)
    fitted_model = (
        LanguageModel.load(spark, model) if model else fit_language_model(train_df)
    )
    if save_model:
        fitted_model.save(spark, save_model)
    scores_df = fitted_model.score(docs_df)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def embedding_neighbours(
    spark: SparkSession,
    source: str,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
    model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``query_every``.

    Each row also reports the number of leaves visited per query and the recall on a sample.
    """
    vectors_df = read_table(spark, source, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % query_every == 0)
    index = VectorIndex.load(spark, model) if model else build_index(vectors_df)
    if save_model:
        index.save(spark, save_model)
    calibration = index.calibrate(queries_df, k, recall)
    return index.search(queries_df, k, visits=calibration.visits).withColumns(
        {
            "leaf_visits": F.lit(calibration.visits),
            "sample_recall": F.lit(calibration.recall),
        }
    )


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Fit the quality classifier to three quarters of the labelled documents."""
    labels_df = read_table(spark, source, "labels").filter(~is_held_out(_QUALITY_FOLDS))
    labels_df = labels_df.select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit_quality_model(read_table(spark, source), labels_df)


def quality_scores(
    spark: SparkSession,
    source: str,
    threshold: float = DEFAULT_THRESHOLD,
    model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Train the quality classifier and return a score and predicted label for every document."""
    fitted_model = (
        QualityModel.load(spark, model) if model else train_quality_model(spark, source)
    )
    if save_model:
        fitted_model.save(spark, save_model)
    scores_df = fitted_model.score(read_table(spark, source))
    return scores_df.select(
        "doc_id",
        is_held_out(_QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark which one to keep."""
    return find_near_duplicates(
        read_table(spark, source), Similarity(shingle_words, percent)
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII spans in each document, without including the matched text.

    The counts and ``base_sha256`` cover only the core PII kinds, so two scans are comparable even
    if they detect different additional kinds.
    """
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(span_strings, ",")

    def filter_by_kind(spans: Column, *kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def build_report(spans: Column) -> Column:
        return F.struct(
            *(
                F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
                for kind in core_kinds
            ),
            F.sha2(format_spans(filter_by_kind(spans, *core_kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans(spans).alias("spans"),
        )

    reports = F.array(let(pii.find_spans(F.col("text")), build_report))
    return read_table(spark, source).select("doc_id", F.inline(reports))


def shuffled_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Write the shuffled documents to shards with equal row counts, and return a manifest."""
    target = target or new_work_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    return write_shards(read_table(spark, source), target, shards, seed).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compressed_token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read them back and return a manifest."""
    target = target or new_work_folder(spark, "token-files")
    write_token_files(
        read_table(spark, source),
        target,
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers),
    )
    tokens_df = read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return with_fingerprints(read_table(spark, source)).select("doc_id", "fingerprint")


def sampled_segmentations(
    spark: SparkSession,
    source: str,
    alpha: float = 0.5,
    seed: int = 0,
    tokenizers: str | None = None,
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizers)
    sampled_df = sample_pieces(read_table(spark, source), model_path, alpha, seed)
    return sampled_df.select(
        "doc_id", F.array_size("ids").alias("n_pieces"), "lossless", "ids"
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        near_duplicate_groups,
        personal_data_report,
        language_model_scores,
        document_fingerprints,
        embedding_neighbours,
        shuffled_shards,
        packed_pieces,
        compressed_token_files,
        sampled_segmentations,
    )
}
