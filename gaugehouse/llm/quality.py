"""Text quality classifier based on NBSVM (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. The binary features are scaled by the
log-count ratio of the two classes and L2-normalized, then used to fit a linear SVM. Scores are
calibrated to probabilities using out-of-fold margins.

N-grams are built from words, word shapes, and the distance to a recent repeat of the same word.
The last two generalize to words and languages that are missing from the labelled data.
"""

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    splitmix64,
    element_row_indices,
    ragged_to_arrow,
    row_sums,
    slice_by_bytes,
    split_batches_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.model_files import read_arrays, write_model
from gaugehouse.llm.svm import SparseRow, fit_linear_svm, fit_platt, sigmoid
from gaugehouse.llm.tasks import (
    Batches,
    broadcast_model,
    materialize_in_small_batches,
    sum_over_batches,
)
from gaugehouse.llm.words import hash_ngrams, hash_strings, split_words
from gaugehouse.operators.joins import broadcast_if_small

logger = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.7
# Shapes use separate hash buckets to avoid collisions with the far more numerous word bigrams.
_WORD_BITS, _SHAPE_BITS = 18, 16
NUM_FEATURES = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)
_MODEL_KIND = "quality model"
_NUM_FOLDS = 3
_FOLD_RESULT_SCHEMA = "fold int, weights binary, converged boolean, margins array<double>, labels array<int>"
_ROWS_PER_KEY = (1 << 32) // NUM_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: log-count ratios, plus weights and an intercept that give log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, output_column: str = "score") -> DataFrame:
        """Add a column with the probability that each row's full ``text`` has label 1.

        No other column is used. Null text or text with no words is scored by the intercept alone.
        """
        get_model = broadcast_model(docs.sparkSession, self)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            chunks = [
                get_model().probabilities(texts[rows]) for rows in slice_by_bytes(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *chunks]))

        return docs.withColumn(
            output_column, predict_probability(F.col("text").cast("string"))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        features, bounds = ngram_features(texts)
        scaled = self.ratios.take(features)
        norms = np.sqrt(row_sums(scaled * scaled, bounds))
        margins = row_sums(scaled * self.weights.take(features), bounds)
        return sigmoid(margins / np.where(norms > 0, norms, 1) + self.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that :meth:`load` can read."""
        write_model(spark, path, _MODEL_KIND, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model. Its scores are identical to the original's."""
        arrays = read_arrays(spark, path, _MODEL_KIND)
        return cls(arrays["ratios"], arrays["weights"], float(arrays["intercept"]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_example_features: int = 12_000_000,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Log-count ratios use all labelled documents. The SVM is fitted on a hash-based sample of at
    most ``max_examples`` documents and ``max_example_features`` n-grams in total.

    Null or invalid labels and documents with conflicting labels are ignored. Label rows are
    deduplicated, but documents are not. If either class has no examples, the model always
    predicts the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    examples = materialize_in_small_batches(
        _build_examples(docs, labels), "examples", compression="zstd"
    )
    counts = sum_over_batches(examples, _count_by_class, 2 * NUM_FEATURES).reshape(
        2, NUM_FEATURES
    )
    get_counts = broadcast_model(docs.sparkSession, counts)
    # Fit each fold in a separate task. The extra last fold trains on the full sample.
    fold_results_df = (
        _sample_examples(examples, max_examples, max_example_features)
        .withColumn("fold", F.explode(F.lit(list(range(_NUM_FOLDS + 1)))))
        .repartitionById(_NUM_FOLDS + 1, "fold")
        .groupBy("fold")
        .applyInArrow(
            lambda sample: _fit_fold(sample, get_counts(), cost), _FOLD_RESULT_SCHEMA
        )
    )
    fold_results = sorted(fold_results_df.collect())
    margins = np.array([margin for result in fold_results for margin in result.margins])
    is_positive = np.array(
        [label for result in fold_results for label in result.labels], bool
    )
    if is_positive.all() or not is_positive.any():
        prior_log_odds = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        return QualityModel(
            np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES), float(prior_log_odds)
        )
    if not fold_results[-1].converged:
        logger.warning("the support vectors had not settled when the last pass ended")
    slope, intercept = fit_platt(margins, is_positive)
    if slope <= 0:
        # Too few examples for cross-validated calibration: fall back to uncalibrated margins.
        slope, intercept = 2.0, 0.0
    weights = slope * np.frombuffer(fold_results[-1].weights)
    return QualityModel(
        _log_count_ratios(counts), weights[:-1], weights[-1] + intercept
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, leaving their columns unchanged."""
    scored_df = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored_df.filter(F.col("score") >= threshold).select("row.*")


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text as a ragged array."""
    codes, bounds, vocabulary = split_words(texts, lower=False)
    doc_indices = element_row_indices(bounds)
    repeat_distances = np.zeros(len(codes), np.uint64)
    for distance in (3, 2, 1):
        is_repeat = (codes[distance:] == codes[:-distance]) & (
            doc_indices[distance:] == doc_indices[:-distance]
        )
        repeat_distances[distance:][is_repeat] = distance
    feature_groups = (
        (hash_strings(vocabulary).take(codes), (1, 2), _WORD_BITS, 0),
        (
            splitmix64(_shapes(vocabulary)).take(codes),
            (1, 2, 3),
            _SHAPE_BITS,
            1 << _WORD_BITS,
        ),
        (repeat_distances, (2, 4), _SHAPE_BITS, 1 << _WORD_BITS),
    )
    key_type = np.uint32 if len(texts) < _ROWS_PER_KEY else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) * NUM_FEATURES
    keys = []
    for hashes, widths, bits, bucket_offset in feature_groups:
        for width in widths:
            ngrams, ngram_bounds = hash_ngrams(hashes, bounds, width)
            buckets = (ngrams >> np.uint64(64 - bits)).astype(key_type)
            keys.append(
                (row_keys[:-1] + bucket_offset).repeat(np.diff(ngram_bounds)) + buckets
            )
    keys = np.sort(np.concatenate(keys))
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return (keys % NUM_FEATURES).astype(np.int32), np.searchsorted(keys, row_keys)


def _shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape as the character classes of its first byte and last two bytes."""
    char_class = np.arange(256)
    char_class[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_class[list(chars.encode())] = ord(chars[0])
    data, bounds = arrow_to_ragged(words)
    first, last = bounds[:-1], bounds[1:] - 1
    return (
        char_class[data[first]] << 16
        | char_class[data[np.maximum(last - 1, first)]] << 8
        | char_class[data[last]]
    )


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def featurize(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            features, bounds = ngram_features(batch["text"])
            batch = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(bounds))
            )
            yield batch.append_column("features", ragged_to_arrow(features, bounds))

    valid_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(valid_labels_df), "doc_id"
    )
    labelled_df = labelled_df.select(
        F.xxhash64("doc_id", "text").alias("turn"),
        "label",
        F.col("text").cast("string"),
    )
    examples = labelled_df.mapInArrow(
        featurize, "turn long, label int, size long, features binary"
    )
    return examples.withColumn("row", F.monotonically_increasing_id())


def _count_by_class(batches: Batches) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches, "features", 16 << 20):
        features, bounds = arrow_to_ragged(batch["features"], np.int32)
        labels = batch["label"].to_numpy().repeat(np.diff(bounds))
        yield np.bincount(labels * NUM_FEATURES + features, minlength=2 * NUM_FEATURES)


def _sample_examples(
    examples: DataFrame, max_examples: int, max_features: int
) -> DataFrame:
    """Take examples in hash order, up to ``max_examples`` rows and ``max_features`` features."""
    eligible_df = examples.filter(F.col("size") <= max_features)
    candidates = (
        eligible_df.select("turn", "row", "size")
        .orderBy("turn", "row")
        .take(max_examples)
    )
    sample_size = np.searchsorted(
        np.cumsum([row.size for row in candidates]), max_features, "right"
    )
    if not sample_size:
        return eligible_df.limit(0)
    last_hash, last_id, _ = candidates[sample_size - 1]
    return eligible_df.filter(
        (F.col("turn") < last_hash)
        | (F.col("turn") == last_hash) & (F.col("row") <= last_id)
    )


def _fit_fold(sample: pa.Table, counts: np.ndarray, cost: float) -> pa.Table:
    """Fit ratios and weights with one fold held out, and compute that fold's margins."""
    sample, fold_id = sample.sort_by("turn"), sample["fold"][0].as_py()
    flat_features, bounds = arrow_to_ragged(
        sample["features"].combine_chunks(), np.int32
    )
    features = np.split(flat_features, bounds[1:-1])
    labels = sample["label"].to_numpy()
    # Stratify by assigning each class round-robin, so the minority class is spread over all folds.
    is_held_out = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS == fold_id
    test_indices = np.flatnonzero(is_held_out)
    train_indices = np.flatnonzero(~is_held_out)
    counts = counts.copy()
    for index in test_indices:
        counts[labels[index], features[index]] -= 1
    ratios = _log_count_ratios(counts)
    train_rows = [_scale_features(features[index], ratios) for index in train_indices]
    weights, converged = fit_linear_svm(
        train_rows, 2.0 * labels[train_indices] - 1, NUM_FEATURES + 1, cost
    )
    test_rows = (_scale_features(features[index], ratios) for index in test_indices)
    margins = np.array([weights[row.places] @ row.values for row in test_rows])
    result = {
        "fold": np.int32(fold_id),
        "weights": weights.tobytes(),
        "converged": converged,
    }
    result |= {"margins": margins, "labels": labels[test_indices]}
    return pa.Table.from_pylist([result])


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1.0
    negative_log_probs, positive_log_probs = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    ratios = np.zeros(NUM_FEATURES)
    ratios[seen] = positive_log_probs - negative_log_probs
    return ratios


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> SparseRow:
    """Scale a document's binary features by ``ratios``, L2-normalize, and append a bias term."""
    values = ratios.take(features)
    values = np.append(values / (np.linalg.norm(values) or 1), 1).astype(np.float32)
    return SparseRow(np.append(features, np.int32(NUM_FEATURES)), values)
