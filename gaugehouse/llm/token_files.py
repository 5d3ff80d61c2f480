"""Store a tokenized corpus in Re-Pair compressed files that support random access.

A store is a directory containing ``shards/``, with files in the :mod:`gaugehouse.llm.grammar`
format, and ``manifest.parquet``, which lists them in order. Each task attempt writes unique file
names and readers only open files in the manifest, so orphans from a lost executor are never read.
Tasks open the files through Arrow, so the directory must be on a file system that Arrow supports.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    ragged_to_arrow,
    split_batches_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.grammar import GrammarFile, compress, file_bytes
from gaugehouse.llm.tasks import Batches, broadcast_model, with_running_total
from gaugehouse.llm.tokens import BATCH_BYTES, TokenEncoder
from gaugehouse.operators.frames import spread
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.workspace import materialize

_LOOKUP_BITS = 22


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_path: str,
    shard_tokens: int = 1 << 21,
    max_rules: int = 1 << 15,
    rounds: int = 5,
    end_id: int = 0,
) -> DataFrame:
    """Write documents (``doc_id``, ``text``) to a new store in id order and return its manifest.

    A shard is closed after the document that brings it to ``shard_tokens`` tokens, so documents
    are never split. Its grammar has at most ``max_rules`` rules, built in ``rounds`` rounds.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written,
    ordered by text hash, and null ids sort first. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    store = Folder(spark, target)
    if store.has("manifest.parquet"):
        raise FileExistsError(f"{target} already holds token files")
    store.make("shards")
    shard_dir = store.full_path("shards")
    get_encoder = broadcast_model(spark, TokenEncoder(tokenizer_path, end_id))

    def write_shards(batches: Batches) -> Batches:
        fs, directory = _locate(shard_dir)
        for shard in _encode_shards(batches, get_encoder(), shard_tokens):
            ids, bounds = arrow_to_ragged(shard["ids"], get_encoder().dtype)
            grammar, sequence = compress(ids, max_rules, rounds)
            content = file_bytes(grammar, sequence, shard["doc_id"], bounds)
            first_id = shard["doc_id"][0].as_py()
            last_id = shard["doc_id"][-1].as_py()
            name = f"from-{first_id}-{uuid4().hex}.repair"
            with fs.open_output_stream(f"{directory}/{name}") as file:
                file.write(content)
            stats = (
                first_id,
                last_id,
                len(shard),
                len(ids),
                len(grammar.rules),
                len(content),
            )
            columns = [
                pa.array([name]),
                *(pa.array([stat], pa.int64()) for stat in stats),
            ]
            yield pa.record_batch(columns, ["file", *stat_cols])

    stat_cols = [
        "first_doc_id",
        "last_doc_id",
        "n_docs",
        "n_tokens",
        "n_rules",
        "n_bytes",
    ]
    sort_keys = ["doc_id", F.xxhash64("text"), "input"]
    typed_docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shard_stats = (
        typed_docs.withColumn("input", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards,
            ", ".join(["file string", *(f"{name} long" for name in stat_cols)]),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    manifest = with_running_total(
        materialize(shard_stats, "shards"), ["serial"], "n_tokens", "start"
    )
    manifest.drop("serial").write.parquet(f"{target}/manifest.parquet")
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per shard, with its size statistics and global token offset (``start``)."""
    return spark.read.parquet(f"{store}/manifest.parquet")


def read_token_files(spark: SparkSession, store: str) -> DataFrame:
    """Decode all documents into ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids``."""
    shard_dir = Folder(spark, store).full_path("shards")

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_shard(shard_dir, entry["file"]) as shard:
                bounds = shard.doc_bounds
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids,
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ragged_to_arrow(shard.ids(0, bounds[-1]), bounds),
                    }
                )

    shards = spread(read_manifest(spark, store).select("file", "start"))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(ranges: DataFrame, store: str) -> DataFrame:
    """Decode the ``ids`` for each distinct corpus-wide token range (``start``, ``length``).

    Only the symbols that cover a range are read. A range may span shards and is truncated at the
    end of the store. Ranges that are null, empty or entirely out of bounds produce no row.
    """
    shard_dir = Folder(ranges.sparkSession, store).full_path("shards")

    def read_segments(batches: Batches) -> Batches:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        for name, shard_segments in groupby(segments, itemgetter("file")):
            with _open_shard(shard_dir, name) as shard:
                for segment in shard_segments:
                    offset = segment["start"] - segment["base"]
                    ids = shard.ids(
                        max(offset, 0), offset + segment["length"]
                    ).tobytes()
                    row = {key: [segment[key]] for key in ("start", "length", "base")}
                    yield pa.record_batch(row | {"ids": [ids]})

    def explode_range_bins(df: DataFrame, start_col: str, length_col: str) -> DataFrame:
        endpoints = F.col(start_col), F.col(start_col) + F.col(length_col) - 1
        bins = F.sequence(
            *(F.shiftright(endpoint, _LOOKUP_BITS) for endpoint in endpoints)
        )
        return df.withColumn("stretch", F.explode(bins))

    shards = read_manifest(ranges.sparkSession, store).withColumnRenamed(
        "start", "base"
    )
    ranges = ranges.select(F.col("start").cast("long"), F.col("length").cast("long"))
    segments = (
        explode_range_bins(ranges.filter("length > 0"), "start", "length")
        .join(explode_range_bins(shards, "base", "n_tokens"), "stretch")
        .filter("start < base + n_tokens AND base < start + length")
        .select("file", "base", "start", "length")
        .distinct()
    )
    segments = segments.repartitionByRange("base", "start").sortWithinPartitions(
        "base", "start"
    )
    decoded = segments.mapInArrow(
        read_segments, "start long, length long, base long, ids binary"
    )
    ordered_ids = F.array_sort(F.collect_list(F.struct("base", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return decoded.groupBy("start", "length").agg(concatenated.alias("ids"))


def _encode_shards(
    batches: Batches, encoder: TokenEncoder, shard_tokens: int
) -> Batches:
    """Tokenize a partition's documents and yield one batch per shard."""
    buffer, remaining = [], shard_tokens
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ragged_to_arrow(ids, bounds)}
        )
        start = 0
        while (stop := np.searchsorted(bounds, bounds[start] + remaining)) < len(
            bounds
        ):
            yield pa.concat_batches([*buffer, encoded[start:stop]])
            buffer, remaining, start = [], shard_tokens, stop
        buffer.append(encoded[start:])
        remaining -= bounds[-1] - bounds[start]
    if remaining < shard_tokens:
        yield pa.concat_batches(buffer)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.removeprefix("file:"))


@contextmanager
def _open_shard(shards: str, name: str) -> Iterator[GrammarFile]:
    fs, directory = _locate(shards)
    with fs.open_input_file(f"{directory}/{name}") as file:
        yield GrammarFile(file)
