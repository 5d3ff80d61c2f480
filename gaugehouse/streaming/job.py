"""Base class for streaming jobs: inbox reads, checkpoint recovery and archive replay."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.session import settings_in_force
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.period_tables import DailyTable, HourlyTable
from gaugehouse.sources.schemas import TableSpec
from gaugehouse.sources.tables import Tables, get_table_path
from gaugehouse.sources.workspace import new_work_folder
from gaugehouse.streaming.replay import replay_to_inbox

logger = logging.getLogger(__name__)

REPLAY_PARTS = 3
# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
# State grows with the number of stations, so store it on executor disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class OutOfOrderError(Exception):
    """Raised when a job that requires arrival order gets a batch older than one already applied."""


def get_batch_marker(batch_id: int) -> str:
    """Return the name of the marker that records a batch as committed to a table."""
    return f"_batch_{batch_id}"


class StreamJob(ABC):
    """A streaming job that reads from an inbox and maintains tables in a target directory.

    The inbox has one directory per streamed table, into which complete Parquet files are moved.
    ``tables`` provides the static tables. The checkpoint is stored under the target, so a new job
    with the same target resumes where the previous one stopped.

    ``files_per_batch`` limits the micro-batch size and does not affect results. Spark processes
    files in modification time order, which must match the readings' arrival order if
    ``needs_arrival_order`` is set.
    """

    streamed: tuple[TableSpec, ...]
    output_mode = "append"
    files_per_batch = 10_000
    needs_arrival_order = False

    def __init__(self, tables: Tables, target: str | None = None):
        self.spark = tables.spark
        self.tables = tables
        self.target = target or new_work_folder(self.spark, "stream")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams, one per table in ``streamed``, into a single stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent, as batches can be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table."""

    def finish(self) -> None:
        """Flush any pending state after the last batch."""

    def start(self, inbox: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering at an interval such as ``"5 minutes"`` or with availableNow."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        streams = [self._follow(inbox, spec) for spec in self.streamed]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_log)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
        )
        with settings_in_force(self.spark, STATE_STORE_SETTINGS):
            return writer.start()

    def run(self, inbox: str | None = None) -> DataFrame:
        """Process new inbox files, or replay the archive if no inbox is given; return the result."""
        if inbox:
            self.start(inbox).awaitTermination()
        else:
            self.replay()
        return self.result()

    def replay(self, parts: int = REPLAY_PARTS) -> None:
        """Replay the archived tables through the job in arrival order, one partition at a time.

        The query stops after each partition and restarts from its checkpoint for the next.
        """
        path = f"{self.target}/replay"
        for inbox in replay_to_inbox(
            self.tables, self.streamed, path, parts, self.needs_arrival_order
        ):
            self.start(inbox).awaitTermination()
        self.finish()

    def daily_table(
        self, name: str, schema: str, key: Sequence[str], time_column: str
    ) -> DailyTable:
        """Open a table under the job's target that is partitioned by day."""
        return DailyTable(
            self.spark, get_table_path(self.target, name), schema, key, time_column
        )

    def hourly_table(
        self, name: str, schema: str, key: Sequence[str], time_column: str
    ) -> HourlyTable:
        """Open a table under the job's target that is partitioned by hour."""
        return HourlyTable(
            self.spark, get_table_path(self.target, name), schema, key, time_column
        )

    def _apply_and_log(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        logger.info("%s: batch %d is stored", type(self).__name__, batch_id)

    def _follow(self, inbox: str, spec: TableSpec) -> DataFrame:
        Folder(self.spark, inbox).make(spec.name)
        return (
            self.spark.readStream.schema(spec.schema)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(f"{inbox}/{spec.name}")
        )
