"""Time-partitioned tables that are updated one day or hour partition at a time."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.functions.clock import truncate_to_hour, is_in_hours
from gaugehouse.sources.folders import Folder, finish_publishing, publishing
from gaugehouse.sources.schemas import READING_KEY, ReadingSpec
from gaugehouse.sources.tables import (
    DAY_COLUMN,
    ROWS_PER_FILE,
    create_empty_df,
    build_prepartitioned_writer,
    build_sorted_writer,
    get_table_path,
    with_partition_columns,
)

# Takes a DataFrame and its key columns, and returns the rows to write.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


class TimePartitionedTable(ABC):
    """A plain Parquet table with one partition for each period of ``time_column``.

    Files are sorted by ``key``, which is also the join key for appends and replacements. An update
    reads and rewrites only the partitions it specifies. Opening the table completes any
    interrupted commit to it or to its parent folder.

    A write can be given a commit ``marker``: an empty file that is published to the table's folder
    together with the data, to record that the write was committed.
    """

    period_column: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_column: str,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.key = list(key)
        self.time_column = time_column
        self.rows_per_file = rows_per_file
        finish_publishing(Folder(spark, self.folder.full_path("..")))
        finish_publishing(self.folder)
        self.folder.make()
        valid_prefixes = ("_", ".", f"{self.period_column}=")
        if not all(entry.startswith(valid_prefixes) for entry in self.folder.entries()):
            raise ValueError(
                f"{path} holds a table that is not laid out by {self.period_column}"
            )

    def periods(self, since: date | None = None) -> list[date]:
        """List the periods that have a partition, from ``since`` onwards."""
        names = [
            entry.removeprefix(f"{self.period_column}=")
            for entry in self.folder.entries()
        ]
        periods = [self._parse(name) for name in names if name[0].isdigit()]
        return [period for period in periods if since is None or period >= since]

    def is_empty(self) -> bool:
        """Return whether the table has no partitions."""
        return not self.periods()

    def has_marker(self, marker: str) -> bool:
        """Return whether the write with this marker has been committed."""
        finish_publishing(self.folder)
        return self.folder.has(marker)

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other files."""
        reader = self.spark.read.schema(self.schema)
        if periods is None:
            return reader.parquet(self.folder.path).drop(self.period_column)
        partitions = filter(
            self.folder.has, map(self._folder_name, sorted(set(periods)))
        )
        paths = [f"{self.folder.path}/{name}" for name in partitions]
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._publish(self._writer(df), append=True)

    def log(self, df: DataFrame, marker: str) -> None:
        """Append roughly time-ordered rows without a shuffle. Idempotent for each marker."""
        if not self.has_marker(marker):
            writer = self._laid_out(df.select(self.columns)).write.partitionBy(
                self.period_column
            )
            writer.option("maxRecordsPerFile", self.rows_per_file)
            self._publish(writer, append=True, marker=marker)

    def append_missing(self, df: DataFrame, periods: Collection[date]) -> None:
        """Idempotently append the rows with new keys. All rows must fall within ``periods``."""
        self.append(df.join(self.read(periods).select(self.key), self.key, "left_anti"))

    def append_distinct(self, df: DataFrame, periods: Collection[date]) -> None:
        """Like :meth:`append_missing`, but also deduplicate the input, all in one shuffle."""
        existing_df = self.read(periods).select(sorted({*self.key, self.time_column}))
        new_df = df.select(*self.columns, F.lit(True).alias("_is_new"))
        combined_df = new_df.unionByName(
            existing_df.withColumn("_is_new", F.lit(False)), allowMissingColumns=True
        )

        def filter_new_keys(partitioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
            is_new_key = F.min("_is_new").over(Window.partitionBy(*key))
            return (
                partitioned_df.distinct()
                .withColumn("_is_free", is_new_key)
                .filter("_is_free")
            )

        self._publish(self._reducing_writer(combined_df, filter_new_keys), append=True)

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        periods: Collection[date],
        prefilter: Callable[..., DataFrame] | None = None,
    ) -> None:
        """Delete the rows that match ``keys_df`` and insert ``df``, all within ``periods``.

        ``prefilter`` must pass every row to be deleted. The rows it excludes are rewritten
        without a shuffle.
        """
        existing_df = self.read(periods)
        candidates_df = (
            prefilter(existing_df, self.time_column) if prefilter else existing_df
        )
        retained_df = candidates_df.join(
            keys_df.select(self.key), self.key, "left_anti"
        )
        merged_df = retained_df.unionByName(df.select(self.columns))
        unaffected_df = (
            prefilter(existing_df, self.time_column, rest=True) if prefilter else None
        )
        self._publish(self._writer(merged_df, unaffected_df), emptied=periods)

    def replace_reduced(
        self, df: DataFrame, reducer: Reduction, periods: Collection[date]
    ) -> None:
        """Like :meth:`replace_periods`, but first apply ``reducer`` to the rows of each key.

        The shuffle that range-partitions rows for the write also co-locates each key's rows.
        """
        self._publish(self._reducing_writer(df, reducer), emptied=periods)

    def replace_periods(
        self, df: DataFrame, periods: Collection[date], marker: str | None = None
    ) -> None:
        """Overwrite the partitions in ``periods``, and any others that ``df`` has rows for.

        ``df`` may be derived from the table itself.
        """
        self._publish(self._writer(df), emptied=periods, marker=marker)

    @abstractmethod
    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""

    @abstractmethod
    def _folder_name(self, period: date) -> str:
        """Return the name of a period's partition folder."""

    @abstractmethod
    def _parse(self, value: str) -> date:
        """Parse a partition value into a period."""

    def _publish(
        self,
        writer: DataFrameWriter,
        append: bool = False,
        emptied: Iterable[date] = (),
        marker: str | None = None,
    ) -> None:
        """Write via staging, as a direct append would also commit a killed job's leftover files."""
        with publishing(self.spark, self.folder.path, append) as staging_path:
            writer.mode("append").parquet(staging_path)
            staging_folder = Folder(self.spark, staging_path)
            for period in emptied:
                staging_folder.make(self._folder_name(period))
            if marker:
                staging_folder.mark(marker)

    def _writer(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> DataFrameWriter:
        df = self._laid_out(df.select(self.columns))
        layout = [self.period_column], self.key, self.rows_per_file
        if prepartitioned_df is None:
            return build_sorted_writer(df, *layout)
        partitioned_df = df.repartitionByRange(self.period_column, *self.key)
        return build_prepartitioned_writer(
            partitioned_df.unionByName(self._laid_out(prepartitioned_df)), *layout
        )

    def _reducing_writer(self, df: DataFrame, reducer: Reduction) -> DataFrameWriter:
        range_cols = [self.period_column, *self.key]
        with_period_df = self._laid_out(df).select(*df.columns, self.period_column)
        reduced_df = reducer(
            with_period_df.repartitionByRange(*range_cols), range_cols
        ).select(self.columns)
        return build_prepartitioned_writer(
            self._laid_out(reduced_df), range_cols[:1], self.key, self.rows_per_file
        )


class DailyTable(TimePartitionedTable):
    """A table partitioned by day, such as ``day=2024-03-10``. Its periods are dates."""

    period_column = DAY_COLUMN

    def read_hours(self, hours: Collection[datetime]) -> DataFrame:
        """Read the given hours, skipping files that only cover other times of day."""
        days = {hour.date() for hour in hours}
        return self.read(days).filter(is_in_hours(self.time_column, hours))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn(DAY_COLUMN, F.col(self.time_column).cast("date"))

    def _folder_name(self, period: date) -> str:
        return f"{DAY_COLUMN}={period}"

    def _parse(self, value: str) -> date:
        return date.fromisoformat(value)


class HourlyTable(TimePartitionedTable):
    """A table partitioned by hour, such as ``hour=2024-03-10_07``, for often-updated output."""

    period_column = "hour"

    def _laid_out(self, df: DataFrame) -> DataFrame:
        day_and_hour = F.substring(F.col(self.time_column).cast("string"), 1, 13)
        return df.withColumn("hour", F.replace(day_and_hour, F.lit(" "), F.lit("_")))

    def _folder_name(self, period: datetime) -> str:
        return f"hour={period.isoformat('_', 'hours')}"

    def _parse(self, value: str) -> datetime:
        day, hour = value.split("_")
        return datetime.combine(date.fromisoformat(day), time(int(hour)))


class _ReadingTable(DailyTable):
    def _laid_out(self, df: DataFrame) -> DataFrame:
        return with_partition_columns(df)


def open_reading_table(
    spark: SparkSession,
    folder: str,
    spec: ReadingSpec,
    rows_per_file: int = ROWS_PER_FILE,
) -> DailyTable:
    """Open the rainfall or water level table in ``folder``, keyed by station and time."""
    path = get_table_path(folder, spec.name)
    return _ReadingTable(
        spark, path, spec.schema, READING_KEY, "observed_at", rows_per_file
    )


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Return the distinct dates in ``time_column``, sorted."""
    return _collect_distinct_periods(df, F.col(time_column).cast("date"))


def collect_distinct_hours(df: DataFrame, time_column: str) -> list[datetime]:
    """Return the distinct values of ``time_column`` truncated to the hour, sorted."""
    return _collect_distinct_periods(df, truncate_to_hour(time_column))


def _collect_distinct_periods(df: DataFrame, period: Column) -> list:
    periods_df = df.select(period.alias("period")).dropna().distinct()
    return sorted(row.period for row in periods_df.collect())
