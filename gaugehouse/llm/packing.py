"""Mixture-controlled sequence packing using deficit round-robin.

Each source is a queue of tokens. In every round a queue is credited with its share of one window
and emits the tokens its credit covers; the remaining credit, its deficit, carries over to the next
round. The output stream is split into windows, so all windows but the last are full.

Credit grows linearly until a queue is exhausted, so the deficits at any round can be computed from
a small table. A task can therefore place any document exactly as a sequential scheduler would, and
deficits carry across partitions without any coordination between them.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    ragged_to_arrow,
    concat_ranges,
    split_batches_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.tasks import (
    Batches,
    broadcast_model,
    materialize_in_small_batches,
    with_running_total,
)
from gaugehouse.llm.tokens import BATCH_BYTES, TOKEN_ID_DTYPE, TokenEncoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, ids binary"
)
# Credit is a fixed-point token count, so that all tasks compute exactly the same values.
_CREDIT_SCALE = 1 << 16


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    weights: Mapping[str, float] | None = None,
    min_turn: int = 8,
    max_queues: int = 64,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``, ``source``) into pieces of training sequences.

    A piece holds ``length`` token ids from ``start`` in its document, at ``offset`` in its
    sequence. ``ids`` are little-endian 32-bit integers. Every token, including one ``end_id`` per
    document, is in exactly one piece. The result depends on the seed, not on input partitioning.

    ``weights`` gives the target proportions by source. When a source is exhausted its share is
    redistributed, and sources without a positive weight are packed last. By default each source
    is weighted by token count, and those beyond the ``max_queues`` largest share one queue.
    A queue whose share of a window is below ``min_turn`` tokens accumulates credit until it can
    emit that many. Raising it gives longer pieces, but the mixture then holds only over several
    windows.

    A null or empty text yields only ``end_id``, and a null source goes to the shared queue.
    Duplicate rows and rows with a null id are packed normally. Empty input gives empty output.
    """
    if window < 1 or min_turn < 1:
        raise ValueError("window and min_turn must be at least 1")
    encoder = TokenEncoder(tokenizer_path, end_id)
    storage_dtype = encoder.dtype
    encoded = materialize_in_small_batches(
        _tokenize_documents(docs, encoder), "token-ids", compression="zstd"
    )
    sources = [name for name, weight in (weights or {}).items() if weight > 0]
    sources = (
        sorted(sources)
        if weights is not None
        else _largest_sources(encoded, max_queues)
    )
    queued = encoded.select(
        "row",
        "doc_tokens",
        _queue_index(sources).alias("queue"),
        F.xxhash64(F.lit(seed), "identity").alias("turn"),
    )
    queued = with_running_total(queued, ["queue", "turn", "row"], "doc_tokens", "ahead")
    tokens_by_queue = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        queue_sizes if weights is None else [*(weights[name] for name in sources), 0]
    )
    schedule = DeficitSchedule(queue_sizes, queue_weights, window, min_turn)

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "ids", 1 << 19):
            ids, bounds = arrow_to_ragged(batch["ids"], storage_dtype)
            doc, position, length = schedule.place(
                batch["ahead"].to_numpy(), np.diff(bounds)
            )
            piece_bounds = lengths_to_bounds(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "start": piece_bounds[:-1] - bounds[doc],
                    "length": length,
                    "doc_tokens": np.diff(bounds)[doc],
                    "sequence_id": position // window,
                    "offset": position % window,
                    "source": batch["source"].take(doc),
                    "ids": ragged_to_arrow(ids.astype(TOKEN_ID_DTYPE), piece_bounds),
                }
            )

    with_offsets = encoded.join(
        queued.select("row", "ahead").hint("shuffle_hash"), "row"
    )
    return with_offsets.select("doc_id", "source", "ahead", "ids").mapInArrow(
        split_into_pieces, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: padded ``ids``, ``n_tokens``, ``piece_offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated, window * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


class DeficitSchedule:
    """A deficit round-robin schedule over queues of known sizes, with random access to any round.

    A phase lasts until a queue is exhausted. For each phase this stores its first round, and each
    queue's cumulative credit and quantum (credit gained per round). A queue emits whole packets,
    which are single tokens unless its share of a window is below ``min_turn``.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int, min_turn: int
    ):
        self.sizes = np.array(sizes, np.int64)
        self.window = window
        is_small = np.array(weights, float) * window < min_turn * sum(weights)
        self.packets = np.where(is_small, min_turn, 1)
        required = _required_credit(self.sizes, self.packets)
        phases = []
        first_round = 0
        credit = np.zeros(len(sizes), np.int64)
        while (is_pending := credit < required).any():
            shares = np.where(is_pending, weights, 0.0)
            shares = shares if shares.any() else is_pending
            quantum = np.ceil(shares / shares.sum() * window * _CREDIT_SCALE).astype(
                np.int64
            )
            is_served = quantum > 0
            num_rounds = np.min(-((credit - required)[is_served] // quantum[is_served]))
            phases.append((first_round, credit, quantum))
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quantum
        phases.append((first_round, credit, np.zeros_like(credit)))
        self.first_rounds, self.credits, self.quanta = map(np.array, zip(*phases))

    def place(
        self, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, output position and length of each piece.

        ``doc_offsets`` holds each document's token offset in the concatenation of all queues.
        """
        doc, position, length = self._turns(doc_offsets, lengths)
        is_run_start = np.ones(len(doc), bool)
        is_run_start[1:] = (doc[1:] != doc[:-1]) | (
            position[1:] != (position + length)[:-1]
        )
        doc = doc[is_run_start]
        begin = position[is_run_start]
        end = begin + np.add.reduceat(length, np.flatnonzero(is_run_start))

        num_windows = (end - 1) // self.window - begin // self.window + 1
        window_start = concat_ranges(begin // self.window, num_windows) * self.window
        position = np.maximum(window_start, begin.repeat(num_windows))
        length = (
            np.minimum(window_start + self.window, end.repeat(num_windows)) - position
        )
        return doc.repeat(num_windows), position, length

    def _turns(
        self, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token span that each document emits in each round that serves it."""
        queue_starts = lengths_to_bounds(self.sizes)
        queue = np.searchsorted(queue_starts, doc_offsets, "right") - 1
        begin = doc_offsets - queue_starts[queue]
        doc, rounds = self._rounds_serving(queue, begin, begin + lengths)
        queue = queue[doc]

        sent_before = self._sent(rounds)
        sent_after = self._sent(rounds + 1)
        is_earlier_queue = np.arange(len(self.sizes)) < queue[:, None]
        turn_start = np.where(is_earlier_queue, sent_after, sent_before).sum(axis=1)
        queue_idx = np.arange(len(doc)), queue
        low = np.maximum(sent_before[queue_idx], begin[doc])
        high = np.minimum(sent_after[queue_idx], (begin + lengths)[doc])
        nonempty = high > low
        return (
            doc[nonempty],
            (turn_start + low - sent_before[queue_idx])[nonempty],
            (high - low)[nonempty],
        )

    def _rounds_serving(
        self, queue: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each document with the rounds it spans or, if fewer, those that emit its packets."""
        first_round = self._round_that_sends(queue, begin + 1)
        num_rounds = self._round_that_sends(queue, end) - first_round + 1
        packet_size = self.packets[queue]
        num_turns = np.minimum(
            num_rounds, (end - 1) // packet_size - begin // packet_size + 1
        )
        doc = np.arange(len(queue)).repeat(num_turns)
        rounds = concat_ranges(first_round, num_turns)
        is_sparse = (num_turns < num_rounds)[doc]
        packet_starts = (
            concat_ranges(begin // packet_size, num_turns) * packet_size[doc]
        )
        rounds[is_sparse] = self._round_that_sends(
            queue[doc[is_sparse]], packet_starts[is_sparse] + 1
        )
        is_new = (np.diff(doc, prepend=-1) != 0) | (np.diff(rounds, prepend=-1) != 0)
        return doc[is_new], rounds[is_new]

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens each queue has emitted after the given number of rounds."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        elapsed = rounds - self.first_rounds[phase]
        credit = self.credits[phase] + elapsed[:, None] * self.quanta[phase]
        return np.minimum(
            credit // (self.packets * _CREDIT_SCALE) * self.packets, self.sizes
        )

    def _round_that_sends(
        self, queue: np.ndarray, num_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the round in which a queue's cumulative output reaches ``num_tokens``."""
        required = _required_credit(num_tokens, self.packets[queue])
        phase = (self.credits[:, queue] < required).sum(axis=0) - 1
        shortfall = required - self.credits[phase, queue]
        return self.first_rounds[phase] + (shortfall - 1) // self.quanta[phase, queue]


def _required_credit(num_tokens: np.ndarray, packet_size: np.ndarray) -> np.ndarray:
    return -(-num_tokens // packet_size) * packet_size * _CREDIT_SCALE


def _tokenize_documents(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    get_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, bounds = get_encoder().encode(batch["text"])
            batch = batch.drop_columns("text").append_column(
                "ids", ragged_to_arrow(ids, bounds)
            )
            yield batch.append_column("doc_tokens", pa.array(np.diff(bounds)))

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", "source", "text").alias("identity"),
        F.col("text").cast("string"),
    )
    schema = "doc_id long, source string, identity long, ids binary, doc_tokens long"
    return rows.mapInArrow(encode_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _largest_sources(encoded: DataFrame, limit: int) -> list[str]:
    sizes = (
        encoded.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    return [row.source for row in sizes.orderBy(F.desc("size"), "source").take(limit)]


def _queue_index(sources: Sequence[str]) -> Column:
    """Map each listed source to its 0-based index, and all others to a final shared queue."""
    position = F.array_position(
        F.lit(list(sources)).cast("array<string>"), F.col("source")
    )
    return F.when(position > 0, position - 1).otherwise(len(sources))
