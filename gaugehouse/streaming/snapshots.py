"""Snapshots that persist a job's state between micro-batches."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse.sources.folders import Folder, finish_publishing, publishing
from gaugehouse.sources.tables import create_empty_df

_AS_OF_PREFIX = "_as_of_"


class Snapshot(NamedTuple):
    """State rows and their as-of hour."""

    rows: DataFrame
    as_of: datetime


class SnapshotStore:
    """Stores one small table per batch, so a retry starts from the same state as the first attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        finish_publishing(self.folder)

    def has(self, batch_id: int) -> bool:
        """Return whether a snapshot exists for the batch."""
        return self.folder.has(str(batch_id))

    def read(self, batch_id: int) -> Snapshot:
        """Return the batch's snapshot, or an empty one as of ``datetime.min`` if none exists."""
        if not self.has(batch_id):
            return Snapshot(create_empty_df(self.spark, self.schema), datetime.min)
        (marker,) = (
            name
            for name in self.folder.entries(str(batch_id))
            if name.startswith(_AS_OF_PREFIX)
        )
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/{batch_id}"
        )
        return Snapshot(df, datetime.fromisoformat(marker.removeprefix(_AS_OF_PREFIX)))

    def latest(self) -> Snapshot:
        """Return the most recent batch's snapshot."""
        return self.read(
            max(map(int, filter(str.isdigit, self.folder.entries())), default=-1)
        )

    def write(self, batch_id: int, rows: DataFrame, as_of: datetime) -> None:
        """Write the snapshot for a batch."""
        with publishing(self.spark, self.folder.path) as staging_path:
            rows.select(self.schema.names).write.parquet(f"{staging_path}/{batch_id}")
            Folder(self.spark, staging_path).mark(
                f"{batch_id}/{_AS_OF_PREFIX}{as_of.isoformat('T', 'hours')}"
            )
