"""Skew-tolerant joins for data in which one key has a large share of the rows.

Nothing is broadcast without a size check, and each join falls back to a shuffle join for larger
inputs. Both size limits can be overridden in the Spark session config.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_KEY = "spark.gaugehouse.broadcastLimitBytes"
SINGLE_TASK_LIMIT_KEY = "spark.gaugehouse.singleTaskLimitBytes"
_DEFAULT_LIMITS = {BROADCAST_LIMIT_KEY: 8 * 2**20, SINGLE_TASK_LIMIT_KEY: 128 * 2**20}
NUM_SALTS = 16
_MAX_HOT_KEYS = 64
# A key is hot from one row per KiB of the single-task limit, which gives about this many sample hits.
_HOT_KEY_SAMPLE_HITS = 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's inputs are small; otherwise let Spark choose."""
    return F.broadcast(df) if _is_within_size_limit(df, BROADCAST_LIMIT_KEY) else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, since Spark's size estimates ignore the rows added by explode."""
    return df.hint("merge")


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_key: str = "station_id",
    how: str = "inner",
    condition: Column | None = None,
    spread_by: str = "observed_at",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that grows with the network, such as stations or their rules.

    A small dimension is broadcast. A large one is replicated per salt, and the fact rows are salted
    by a hash of ``spread_by``, so that a hot station is distributed over many tasks, which adaptive
    query execution may split further. ``condition`` is an additional join predicate.

    ``traffic`` is a DataFrame that is cheap to count and has roughly the same key distribution as
    ``fact_df``. If given, only hot keys are salted; otherwise every key gets ``NUM_SALTS`` salts.
    It never changes the result.
    """
    dimension_df = dimension_df.withColumnRenamed(join_key, "_dimension_key")
    join_condition = F.col(join_key) == F.col("_dimension_key")
    if condition is not None:
        join_condition &= condition
    if _is_within_size_limit(
        dimension_df, BROADCAST_LIMIT_KEY
    ) or _is_projection_broadcastable(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), join_condition, how).drop(
            "_dimension_key"
        )
    hot_key_salts, default_salts = (
        ({}, NUM_SALTS) if traffic is None else (find_hot_keys(traffic, join_key), 1)
    )

    def get_salt_count(column: str) -> Column:
        overrides = (
            F.when(F.col(column).eqNullSafe(value), count)
            for value, count in hot_key_salts.items()
        )
        return F.coalesce(*overrides, F.lit(default_salts))

    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), get_salt_count(join_key))
    )
    salt_values = F.sequence(F.lit(0), get_salt_count("_dimension_key") - 1)
    replicated_df = dimension_df.withColumn("_copy", F.explode(salt_values))
    joined_df = salted_df.join(
        hint_shuffle_join(replicated_df),
        join_condition & (F.col("_salt") == F.col("_copy")),
        how,
    )
    return joined_df.drop("_dimension_key", "_salt", "_copy")


def find_hot_keys(df: DataFrame, key_column: str) -> dict[object, int]:
    """Map each key with more rows than an average shuffle partition to the partition count it needs.

    Null counts as a key. Only the ``_MAX_HOT_KEYS`` most frequent keys are returned.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.rollup(key_column).agg(
        F.count("*").alias("_rows"), F.grouping(key_column).alias("_is_total")
    )
    top_counts = counts_df.orderBy(
        F.desc("_is_total"), F.desc("_rows"), key_column
    ).take(_MAX_HOT_KEYS + 1)
    partitions_by_key = {
        value: ceil(num_partitions * row_count / top_counts[0][1])
        for value, row_count, _ in top_counts[1:]
    }
    return {value: count for value, count in partitions_by_key.items() if count > 1}


def is_hot_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return a predicate for keys that, based on a sample, have too many rows for one task.

    It is true for all rows of a key or for none, and must only be used to route rows.
    """
    if _is_within_size_limit(df, SINGLE_TASK_LIMIT_KEY):
        return F.lit(False)
    key_hash = F.xxhash64(*key_columns)
    sample_fraction = min(
        1.0,
        _HOT_KEY_SAMPLE_HITS
        * 1024
        / max(1, _get_size_limit(df, SINGLE_TASK_LIMIT_KEY)),
    )
    sample_counts_df = (
        df.select(*key_columns)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("code"))
        .count()
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("count") >= _HOT_KEY_SAMPLE_HITS
    ).orderBy(F.desc("count"))
    hot_hashes = [row.code for row in hot_keys_df.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)


def join_aggregates(
    df: DataFrame,
    aggregates_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join one aggregate row per key to a DataFrame whose keys may be arbitrarily skewed.

    Spark would reuse the aggregate's partitioning, but can split a skewed partition only when both
    sides come directly from a shuffle. Unless ``df`` fits in a single task, a redundant hash-based
    join key is therefore added to force a reshuffle of the aggregates.
    """
    if _is_within_size_limit(df, SINGLE_TASK_LIMIT_KEY):
        return df.join(aggregates_df, list(join_keys), how)
    # A boolean is enough and, unlike a full hash, adds almost nothing to a compressed shuffle.
    shuffle_key = F.xxhash64(*join_keys) == 0
    keyed_aggregates_df = aggregates_df.withColumn("_route", shuffle_key)
    return (
        df.withColumn("_route", shuffle_key)
        .join(keyed_aggregates_df, [*join_keys, "_route"], how)
        .drop("_route")
    )


def _is_within_size_limit(df: DataFrame, config_key: str) -> bool:
    """Return whether the total stored size of the DataFrame's inputs is within the given limit."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return sum(int(str(size)) for size in sizes) <= _get_size_limit(df, config_key)


def _is_projection_broadcastable(df: DataFrame) -> bool:
    """Return whether the columns selected from a larger table are small enough to broadcast."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= _get_size_limit(df, BROADCAST_LIMIT_KEY)


def _get_size_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
