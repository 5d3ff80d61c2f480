"""Helpers for broadcasting models and aggregating counts across Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugehouse.llm.arrays import lengths_to_bounds
from gaugehouse.session import settings_in_force
from gaugehouse.sources.workspace import materialize

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for tasks to call.

    Each worker process deserializes the object once, so later tasks in the job reuse its caches.
    """
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> T:
        if "model" not in broadcast_var.value:
            broadcast_var.value["model"] = cloudpickle.loads(
                broadcast_var.value["packed"]
            )
        return broadcast_var.value["model"]

    return get_model


def materialize_in_small_batches(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize a text-processing DataFrame with Arrow batches capped at a few megabytes.

    Spark's default batches can be ten times larger, and an executor holds several copies of each.
    """
    with settings_in_force(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}
    ):
        return materialize(df, purpose, compression=compression)


def to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Return an integer vector's non-zero entries as a batch for :func:`sum_sparse_entries`."""
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"index": indices, "value": vector[indices].astype(np.int64)}
    )


def sum_sparse_entries(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum (``index``, ``value``) rows into a dense vector of length ``size``."""
    sums = entries_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return totals


def sum_over_batches(
    df: DataFrame, count_func: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the integer vectors that ``count_func`` yields across all partitions."""

    def count_partition(batches: Batches) -> Batches:
        yield to_sparse_batch(sum(count_func(batches), np.zeros(size, np.int64)))

    return sum_sparse_entries(
        df.mapInArrow(count_partition, "index long, value long"), size
    )


def with_running_total(
    df: DataFrame, order: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the running total of ``value_column`` sorted by ``order``, excluding the current row.

    Rows are range-partitioned and summed within each partition. Only one total per partition
    passes through the single-task window, and only the resulting offsets are broadcast.
    """

    def accumulate(batches: Batches) -> Batches:
        running_total = 0
        for batch in batches:
            totals = running_total + lengths_to_bounds(batch[value_column].to_numpy())
            running_total = totals[-1]
            yield batch.append_column(output_column, pa.array(totals[:-1]))

    schema = StructType(
        [*df.schema.toNullable(), StructField(output_column, LongType())]
    )
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = partitioned_df.mapInArrow(accumulate, schema).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "running-totals")
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(value_column).alias("_total"))
        .select(
            "_range",
            F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias(
                "_shift"
            ),
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col(output_column) + F.col("_shift")).alias(output_column)
    )
