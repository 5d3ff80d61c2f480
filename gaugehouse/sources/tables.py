"""Reading and writing Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.functions.clock import HOUR, floor_time_nullable, is_within
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.schemas import READING_KEY, READINGS, TableSpec

DAY_COLUMN = "day"
HOUR_COLUMN = "observed_hour"
ROWS_PER_FILE = 10_000_000


class Tables:
    """A catalog of the tables in one folder, loaded lazily by spec: ``tables[RAINFALL]``.

    A table is the file or folder ``<name>.parquet``. DataFrames passed in ``frames`` override the
    stored tables, so operators also work on tables that were never written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[TableSpec, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self._scan(spec).drop(DAY_COLUMN)

    def replacing(self, frames: Mapping[TableSpec, DataFrame]) -> Tables:
        """Return a copy with the given tables overridden by ``frames``."""
        return Tables(self.spark, self.folder, {**self._frames, **frames})

    def observed_between(self, start: datetime, end: datetime) -> Tables:
        """Filter readings to those observed in ``[start, end)``, using partition pruning."""
        last_day = (end - timedelta.resolution).date()
        filtered_dfs = {}
        for spec in READINGS:
            df = self._scan(spec)
            if DAY_COLUMN in df.columns:
                df = df.filter(F.col(DAY_COLUMN).between(start.date(), last_day))
            filtered_dfs[spec] = df.filter(is_within("observed_at", start, end))
        return self.replacing(filtered_dfs)

    def _scan(self, spec: TableSpec) -> DataFrame:
        if spec not in self._frames:
            if self.folder is None:
                raise KeyError(
                    f"no frame and no folder was given for table {spec.name}"
                )
            reader = self.spark.read.schema(spec.schema)
            self._frames[spec] = reader.parquet(get_table_path(self.folder, spec.name))
        return self._frames[spec]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's columns in schema order and cast them to their declared types."""
    return df.select(
        [F.col(column.name).cast(column.data_type) for column in spec.fields]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def with_partition_columns(readings_df: DataFrame) -> DataFrame:
    """Add the day partition column and the observation hour used for data skipping.

    A filter on a stored hour can be pushed down to the files, but one on a computed hour cannot.
    """
    observed_at = F.col("observed_at")
    hour = floor_time_nullable(observed_at, HOUR)
    return readings_df.withColumns(
        {HOUR_COLUMN: hour, DAY_COLUMN: observed_at.cast("date")}
    )


def build_sorted_writer(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    rows_per_file: int,
) -> DataFrameWriter:
    """Build a writer that partitions by ``partition_cols`` and writes sorted, size-capped files.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    Sorting by station and time enables data skipping with Parquet min/max statistics.
    """
    return build_prepartitioned_writer(
        df.hint("rebalance", *partition_cols), partition_cols, order, rows_per_file
    )


def build_prepartitioned_writer(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    rows_per_file: int,
) -> DataFrameWriter:
    """Like :func:`build_sorted_writer`, for a DataFrame that is already range-partitioned."""
    return (
        df.sortWithinPartitions(*partition_cols, *order)
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", rows_per_file)
    )


def write_table(
    df: DataFrame,
    folder: str,
    spec: TableSpec,
    rows_per_file: int = ROWS_PER_FILE,
    distinct: bool = False,
) -> None:
    """Write a declared table, which must not exist yet. Readings are partitioned by day.

    With ``distinct``, rows are deduplicated. For readings, this reuses the partitioning shuffle.
    """
    df = conform_to_schema(df, spec)
    layout = [DAY_COLUMN], READING_KEY, rows_per_file
    if spec not in READINGS:
        df = df.distinct() if distinct else df
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
    elif distinct:
        with_day_df = with_partition_columns(df).drop(HOUR_COLUMN)
        partitioned_df = with_day_df.repartitionByRange(
            DAY_COLUMN, *READING_KEY, spec.id_column
        )
        writer = build_prepartitioned_writer(
            with_partition_columns(partitioned_df.distinct()), *layout
        )
    else:
        writer = build_sorted_writer(with_partition_columns(df), *layout)
    writer.parquet(get_table_path(folder, spec.name))


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the named table with ``df``, and read it back."""
    with publishing(df.sparkSession, folder) as staging_path:
        df.write.parquet(get_table_path(staging_path, name))
    return df.sparkSession.read.schema(df.schema).parquet(get_table_path(folder, name))


def publish_batch(df: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Write a micro-batch to a table as a ``batch=`` partition, overwriting any earlier attempt."""
    with publishing(df.sparkSession, get_table_path(folder, name)) as staging_path:
        df.write.parquet(f"{staging_path}/batch={batch_id}")
