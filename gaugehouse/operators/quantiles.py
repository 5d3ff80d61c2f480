"""Exact percentiles of groups too large to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import integer_divide


def build_cumulative_histogram(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    descending: bool = False,
) -> DataFrame:
    """Return ``frequency``, cumulative ``last_position`` and ``group_size`` per group and value.

    Only distinct values are sorted, so the cost per group is bounded by the range and resolution
    of the values rather than by the row count.
    """
    group_window = Window.partitionBy(*group_columns)
    ordered_window = group_window.orderBy(
        F.desc(value_column) if descending else F.asc(value_column)
    )
    return (
        df.groupBy(*group_columns, value_column)
        .agg(F.count("*").alias("frequency"))
        .withColumn("last_position", F.sum("frequency").over(ordered_window))
        .withColumn("group_size", F.sum("frequency").over(group_window))
    )


def contains_percentile(percentile: Column | int) -> Column:
    """Return a predicate for the histogram row containing rank ``ceil(percentile * group_size / 100)``."""
    target_position = integer_divide(F.col("group_size") * percentile + 99, 100)
    last_position = F.col("last_position")
    return (last_position - F.col("frequency") < target_position) & (
        target_position <= last_position
    )
