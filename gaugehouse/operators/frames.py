"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.session import get_shuffle_partitions


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_with_label(
    frames: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        frame.select(F.lit(name).alias(label_column), "*")
        for name, frame in frames.items()
    )


def spread(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition compute-heavy rows across all shuffle partitions.

    Without an explicit partition count, adaptive query execution would coalesce them into one task
    because they are small in bytes.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *key)


def merge_metrics(frames: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned_df = union_by_name(frames)
    return unioned_df.agg(
        *[F.max(column).alias(column) for column in unioned_df.columns]
    )


def unpivot(
    frame: DataFrame, label_column: str, output_rows: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot each row into several labelled rows, specified as ``{name: {column: value}}``."""
    structs = [
        F.struct(
            F.lit(name).alias(label_column),
            *[value.alias(column) for column, value in row.items()]
        )
        for name, row in output_rows.items()
    ]
    return frame.select(F.inline(F.array(*structs)))
