"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each partition to each destination
follow a matrix hypergeometric distribution. Sampling that matrix, permuting each partition,
exchanging the rows and permuting each destination therefore gives a uniform permutation with one
shuffle (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003).

Each destination is a cell, a range of slots within one shard, so no task has to hold a whole
shard. The full matrix is never materialized either: each task samples only the rows it needs.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import lengths_to_bounds
from gaugehouse.llm.tasks import broadcast_model
from gaugehouse.sources.workspace import materialize

_CELLS_PER_PARTITION = 2
# Number of low bits in monotonically_increasing_id() that hold the position within the partition.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and ``slot``, both contiguous from 0.

    Shard sizes differ by at most one row, with the larger shards first. The result is
    deterministic for a given seed and input partitioning. Assignment ignores column values, so
    nulls, ties and duplicates need no special handling and hot keys cause no skew. If there are
    fewer rows than shards, the last shards are empty.

    The locally permuted partitions are materialized so that a task retried after executor loss
    sends exactly the rows that were counted.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    permuted_df = (
        df.drop("shard", "slot")
        .select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("send"), "serial"))
        .select("row", F.monotonically_increasing_id().alias("serial"))
    )
    permuted_df = materialize(permuted_df, "permuted", compression="zstd")
    partition_id = F.shiftright("serial", _POSITION_BITS)
    counts = dict(permuted_df.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    ]
    cells_per_shard = -(-_CELLS_PER_PARTITION * len(partition_sizes) // num_shards)
    cell_sizes = _split_evenly(
        _split_evenly(np.array(sum(partition_sizes)), num_shards), cells_per_shard
    )
    first_slots = (np.cumsum(cell_sizes, axis=1) - cell_sizes).ravel()
    matrix = CommunicationMatrix(np.array(partition_sizes), cell_sizes.ravel(), seed)
    get_plan = broadcast_model(df.sparkSession, (matrix, first_slots))

    @F.arrow_udf("cell int, first_slot long")
    def assign_cells(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix, first_slots = get_plan()
        get_cell_ends = lru_cache(1)(lambda source_id: np.cumsum(matrix.row(source_id)))
        for row_ids in id_batches:
            source_ids, positions = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            cell_ids = np.empty(len(row_ids), np.int32)
            for source_id in np.unique(source_ids):
                mask = source_ids == source_id
                cell_ids[mask] = np.searchsorted(
                    get_cell_ends(source_id), positions[mask], "right"
                )
            yield pa.StructArray.from_arrays(
                [cell_ids, first_slots[cell_ids]], ["cell", "first_slot"]
            )

    assigned_df = permuted_df.withColumn("to", assign_cells("serial")).select(
        "row", "serial", "to.*"
    )
    cell_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), "serial"), "serial"
    )
    return assigned_df.repartitionById(cell_sizes.size, "cell").select(
        "row.*",
        (F.col("cell") / cells_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + F.row_number().over(cell_window) - 1).alias("slot"),
    )


def write_shards(
    df: DataFrame, output_path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle rows into a new Parquet table partitioned by ``shard``, and return that table."""
    sharded_df = shuffle_into_shards(df, num_shards, seed)
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_path, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


class CommunicationMatrix:
    """A random matrix with row sums ``source_sizes`` and column sums ``destination_sizes``."""

    def __init__(
        self, source_sizes: np.ndarray, destination_sizes: np.ndarray, seed: int
    ):
        self._supplied = lengths_to_bounds(source_sizes)
        self._demands = destination_sizes
        self._seed = seed % (1 << 64)

    def row(self, source_id: int) -> np.ndarray:
        """Return the number of rows that one source partition sends to each destination.

        The range of sources is bisected repeatedly. Each step splits the destination counts with
        a random sample seeded by that range, so all tasks compute rows of the same matrix.
        """
        low = 0
        high = len(self._supplied) - 1
        counts = self._demands
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            left_counts = sample_hypergeometric(
                rng, counts, self._supplied[middle] - self._supplied[low]
            )
            if source_id < middle:
                high, counts = middle, left_counts
            else:
                low, counts = middle, counts - left_counts
        return counts


def sample_hypergeometric(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample per-category counts without replacement from a population of any size.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. Bernoulli sampling
    gives a uniform subset of approximately the right size, which stays uniform when random items
    are added or removed to reach ``sample_size``.
    """
    sampled = rng.binomial(
        population_counts, sample_size / max(population_counts.sum(), 1)
    )
    shortfall = sample_size - sampled.sum()
    pool_ends = np.cumsum(population_counts - sampled if shortfall > 0 else sampled)
    item_indices = rng.choice(pool_ends[-1], abs(shortfall), replace=False)
    adjustment = np.bincount(
        np.searchsorted(pool_ends, item_indices, "right"),
        minlength=len(population_counts),
    )
    return sampled + np.sign(shortfall) * adjustment


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total into parts that differ by at most one, along a new last axis."""
    return (totals[..., None] + np.arange(num_parts)[::-1]) // num_parts
