"""Train a GRU language model on a full corpus and score documents with it.

A document is tokenized into lower-cased words plus an end token. The model is class-factored::

    P(word | history) = P(class | history) * P(word | class, history)

The most frequent words (the head) are binned into classes by frequency, and the network predicts
both factors. Every other word is assigned to a tail class by its last two bytes, and its
probability within that class is proportional to its corpus count plus one. Each tail class
reserves one count for out-of-vocabulary words. The network therefore has a fixed size, while the
vocabulary is open and is stored in a table that grows with the corpus.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    ragged_to_arrow,
    lookup_indices,
    row_sums,
    run_bounds,
    split_batches_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.gru import END_SYMBOL, GruNetwork
from gaugehouse.llm.model_files import read_arrays, read_model_table, write_model
from gaugehouse.llm.tasks import (
    Batches,
    broadcast_model,
    to_sparse_batch,
    sum_sparse_entries,
    sum_over_batches,
)
from gaugehouse.llm.words import list_words, split_words
from gaugehouse.sources.workspace import materialize

logger = logging.getLogger(__name__)

HEAD_CLASSES = 16
TAIL_CLASSES = 24
_MODEL_KIND = "language model"
_SUFFIX_BUCKETS = 509
_MAX_LEXICON_WORD_LENGTH = 48
_COUNT_BATCH_BYTES = 16 << 20
_SCORE_BATCH_BYTES = 32 << 20
_TASKS_PER_CORE = 16
# Parameter updates are summed as fixed-point integers, so the result is order-independent.
_UPDATE_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words with their counts. The first ``head_words`` have a symbol each."""

    words: pa.Array
    counts: np.ndarray
    head_words: int

    def head(self) -> "Lexicon":
        """Return a lexicon containing only the head words."""
        rows = np.arange(self.head_words)
        return Lexicon(self.words.take(rows), self.counts[rows], self.head_words)

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Map each word to its head symbol, falling back to the symbol of its suffix bucket."""
        rank = (
            pc.index_in(words, self.words[: self.head_words]).fill_null(-1).to_numpy()
        )
        data, bounds = arrow_to_ragged(words)
        last_byte, second_last_byte = (
            data.take(bounds[1:] - offset).astype(np.int32) for offset in (1, 2)
        )
        suffix_bucket = (
            second_last_byte * (np.diff(bounds) > 1) * 257 + last_byte
        ) % _SUFFIX_BUCKETS
        return (
            END_SYMBOL + 1 + np.where(rank >= 0, rank, self.head_words + suffix_bucket)
        ).astype(np.uint16)

    def counts_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the lexicon."""
        return np.append(self.counts, 0)[lookup_indices(self.words, distinct_words)]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``word_counts`` is a materialized table; all other fields are bounded in size."""

    word_counts: DataFrame
    lexicon: Lexicon
    network: GruNetwork
    parameters: np.ndarray
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row, carrying the hidden state through each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (log10 probability under an add-one smoothed unigram model) and ``score``
        (log10 probability under this model). Null or empty text counts as a single end token.
        Duplicate rows and rows with a null id are each scored. Counts for words outside the
        lexicon come from a join with the full word count table.
        """
        token_counts = self.symbol_tokens
        vocab_sizes = self.symbol_words
        class_mass = np.bincount(self.network.class_of, token_counts + vocab_sizes) + 1
        scorer = _PartialScorer(
            self.lexicon, self.network, self.parameters, np.log10(class_mass)
        )
        get_scorer = broadcast_model(docs_df.sparkSession, scorer)
        scored_df = _select_texts(docs_df).mapInArrow(
            lambda batches: get_scorer().score(batches), _PartialScorer.SCHEMA
        )
        scored_df = scored_df.withColumn("row", F.monotonically_increasing_id())
        scored_df = materialize(scored_df, "scored", compression="zstd")

        rare_df = scored_df.select("row", F.explode("rare_words").alias("word"))
        rare_df = (
            rare_df.join(self.word_counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        scored_df = scored_df.join(rare_df, "row", "left").fillna(0, ["known", "logs"])
        log_unigram_mass = log10(token_counts.sum() + vocab_sizes.sum() + 1)
        log_numerator = (
            F.col("common_logs") + F.col("logs") + log10(token_counts[END_SYMBOL] + 1)
        )
        return scored_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.col("known") + int(vocab_sizes[END_SYMBOL])).alias(
                "n_known"
            ),
            F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
            (log_numerator - F.col("n_tokens") * log_unigram_mass).alias("base_score"),
            (F.col("partial_score") + F.col("logs")).alias("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including the full word count table, for :meth:`load`."""
        word_bytes, word_bounds = arrow_to_ragged(self.lexicon.words)
        arrays = vars(self.network) | {
            "letters": word_bytes,
            "word_bounds": word_bounds,
            "counts": self.lexicon.counts,
            "head_words": self.lexicon.head_words,
            "parameters": self.parameters,
            "totals": [self.symbol_tokens, self.symbol_words],
        }
        write_model(spark, path, _MODEL_KIND, arrays, word_counts=self.word_counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model. It produces the same scores as the original."""
        arrays = read_arrays(spark, path, _MODEL_KIND)
        words = ragged_to_arrow(arrays["letters"], arrays["word_bounds"]).view(
            pa.string()
        )
        sizes = int(arrays["hidden"]), int(arrays["window"])
        return cls(
            read_model_table(spark, path, "word_counts"),
            Lexicon(words, arrays["counts"], int(arrays["head_words"])),
            GruNetwork(arrays["class_of"], arrays["head_bounds"], *sizes),
            arrays["parameters"],
            *arrays["totals"],
        )


def fit_language_model(
    docs_df: DataFrame,
    hidden_size: int = 16,
    window: int = 16,
    head_words: int = 1023,
    lexicon_words: int = 1 << 18,
    replica_tokens: int = 1 << 20,
    rounds: int = 4,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Train for one epoch on ``docs_df`` (``doc_id``, ``text``) with truncated backpropagation.

    Documents are hash-partitioned into replicas of about ``replica_tokens`` tokens. In each of the
    ``rounds``, a growing number of replicas train in parallel from the current parameters, and
    their updates are averaged. Replica assignment depends only on content, so results are
    deterministic across input partitionings and reruns. ``lexicon_words`` limits the broadcast
    size and does not affect scores. On empty input the model keeps its initial parameters.
    """
    if not 0 <= head_words <= min(lexicon_words, 1 << 15):
        raise ValueError("head_words must not exceed lexicon_words or 32768")
    docs_df = _select_texts(docs_df)
    # Counts are already pre-aggregated within tasks, so shuffle them without a map-side combine.
    partial_counts_df = docs_df.mapInArrow(
        _count_words, "word string, count long"
    ).repartition("word")
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    lexicon = _build_lexicon(word_counts_df, lexicon_words, head_words)
    token_counts, vocab_sizes = _count_symbols(word_counts_df, lexicon)
    token_counts[END_SYMBOL] = docs_df.count()
    vocab_sizes[END_SYMBOL] = token_counts[END_SYMBOL] > 0

    network = GruNetwork(
        *_assign_classes(token_counts[: lexicon.head_words + 1]), hidden_size, window
    )
    params = network.initial(token_counts, seed)
    num_replicas = max(rounds, -(-int(token_counts.sum()) // replica_tokens))
    streams_df = _build_training_streams(docs_df, lexicon, num_replicas, seed)
    round_stops = (
        np.geomspace(num_replicas, 1, rounds)[::-1].round().astype(int).tolist()
    )
    # A large corpus has millions of replicas, so a task may train several sequentially.
    max_tasks = _TASKS_PER_CORE * docs_df.sparkSession.sparkContext.defaultParallelism
    for start, stop in pairwise(sorted({0, *round_stops})):
        logger.info("training replicas %d to %d of %d", start + 1, stop, num_replicas)
        round_df = streams_df.filter(F.col("replica").between(start, stop - 1))
        round_df = round_df.repartitionById(min(stop - start, max_tasks), "replica")
        params = _train_round(round_df, network, params, learning_rate)
    return LanguageModel(
        word_counts_df, lexicon, network, params, token_counts, vocab_sizes
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
        words = split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _build_lexicon(
    word_counts_df: DataFrame, max_words: int, head_words: int
) -> Lexicon:
    """Collect the most frequent short words. An approximate quantile cutoff keeps the sort small."""
    short_words_df = word_counts_df.filter(
        F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH
    )
    relative_error = 1e-4
    quantile = max(
        0.0, 1 - max_words / max(short_words_df.count(), 1) - 2 * relative_error
    )
    cutoff = min(
        short_words_df.approxQuantile("count", [quantile], relative_error), default=0
    )
    top_words_df = (
        short_words_df.filter(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
    )
    words, counts = (
        column.combine_chunks() for column in top_words_df.toArrow().columns
    )
    return Lexicon(words, counts.to_numpy(), min(head_words, len(words)))


def _count_symbols(word_counts_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""
    num_symbols = 1 + lexicon.head_words + _SUFFIX_BUCKETS
    head_lexicon = lexicon.head()

    def count_batches(batches: Batches):
        for batch in batches:
            symbols = head_lexicon.symbols_of(batch["word"])
            token_counts = np.bincount(
                symbols, batch["count"].to_numpy(), num_symbols
            ).astype(np.int64)
            yield np.concatenate(
                [token_counts, np.bincount(symbols, minlength=num_symbols)]
            )

    return sum_over_batches(word_counts_df, count_batches, 2 * num_symbols).reshape(
        2, num_symbols
    )


def _assign_classes(head_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's class and the bounds of the head classes.

    Head symbols are binned into classes of equal total square-root frequency. Suffix buckets are
    assigned round-robin to the tail classes.
    """
    mass = np.sqrt(head_counts + 1)
    head_bounds = run_bounds((np.cumsum(mass) - mass) * HEAD_CLASSES // mass.sum())
    num_head_classes = len(head_bounds) - 1
    head_class_ids = np.arange(num_head_classes).repeat(np.diff(head_bounds))
    tail_class_ids = num_head_classes + np.arange(_SUFFIX_BUCKETS) % TAIL_CLASSES
    return (
        np.concatenate([head_class_ids, tail_class_ids]).astype(np.uint8),
        head_bounds,
    )


def _append_end_symbols(symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return ragged_to_arrow(
        np.insert(symbols, bounds[1:], END_SYMBOL), bounds + np.arange(len(bounds))
    )


def _build_training_streams(
    docs_df: DataFrame, lexicon: Lexicon, num_replicas: int, seed: int
) -> DataFrame:
    head_lexicon = lexicon.head()

    def encode(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words, bounds = list_words(batch["text"])
            symbols = _append_end_symbols(head_lexicon.symbols_of(words), bounds)
            yield pa.record_batch({"turn": batch["turn"], "symbols": symbols})

    hashed_df = docs_df.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn"), "text"
    )
    streams_df = hashed_df.mapInArrow(encode, "turn long, symbols binary")
    streams_df = streams_df.withColumn(
        "replica", F.pmod("turn", F.lit(num_replicas)).cast("int")
    )
    return materialize(streams_df, "symbols", compression="zstd")


def _train_round(
    streams_df: DataFrame,
    network: GruNetwork,
    initial_params: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train every replica from the same initial parameters and apply the average update.

    Each replica appends a 1 to its update, so the last entry of the sum counts the replicas.
    """

    def train_replica(replica: pa.Table) -> pa.Table:
        stream, _ = arrow_to_ragged(
            replica.sort_by("turn")["symbols"].combine_chunks(), np.uint16
        )
        update = np.append(
            network.train(initial_params, stream, learning_rate) - initial_params, 1
        )
        return pa.table(to_sparse_batch(np.rint(update * _UPDATE_FIXED_POINT_SCALE)))

    updates_df = streams_df.groupBy("replica").applyInArrow(
        train_replica, "index long, value long"
    )
    update_sum = sum_sparse_entries(updates_df, len(initial_params) + 1)
    return (initial_params + update_sum[:-1] / max(update_sum[-1], 1)).astype(
        np.float32
    )


@dataclass(frozen=True)
class _PartialScorer:
    """Computes scores within a task, excluding the log counts of words outside the lexicon."""

    SCHEMA = (
        "doc_id long, n_tokens long, n_common long, common_logs double, "
        "rare_words array<string>, partial_score double"
    )

    lexicon: Lexicon
    network: GruNetwork
    parameters: np.ndarray
    class_logs: np.ndarray

    def score(self, batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _SCORE_BATCH_BYTES):
            encoded = pa.concat_batches(
                map(self._read, split_batches_by_bytes([batch], "text", 4 << 20))
            )
            symbols, bounds = arrow_to_ragged(encoded["symbols"], np.uint16)
            log_probs = self.network.log_likelihoods(
                self.parameters, symbols, bounds
            ) / log(10)
            partial_score = pa.array(log_probs + encoded["tail_logs"].to_numpy())
            encoded = encoded.drop_columns(["symbols", "tail_logs"])
            yield encoded.append_column("partial_score", partial_score)

    def _read(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, bounds, distinct_words = split_words(batch["text"])
        symbols = self.lexicon.symbols_of(distinct_words)
        counts = self.lexicon.counts_of(distinct_words)
        log_counts = np.log10(counts + 1)
        is_tail = symbols > self.lexicon.head_words
        tail_log_probs = np.where(
            is_tail, log_counts - self.class_logs[self.network.class_of[symbols]], 0
        )
        rare_positions = np.flatnonzero((counts == 0).take(codes))
        rare_bounds = np.searchsorted(rare_positions, bounds).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds) + 1,
                "n_common": np.diff(bounds) - np.diff(rare_bounds),
                "common_logs": row_sums(log_counts.take(codes), bounds),
                "rare_words": pa.ListArray.from_arrays(
                    rare_bounds, distinct_words.take(codes[rare_positions])
                ),
                "symbols": _append_end_symbols(symbols.take(codes), bounds),
                "tail_logs": row_sums(tail_log_probs.take(codes), bounds),
            }
        )
