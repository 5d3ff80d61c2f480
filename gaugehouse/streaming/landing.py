"""Streaming job that stages source files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators import staging
from gaugehouse.session import map_concurrently
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import FEED_MAPPING, RAW_FILE
from gaugehouse.sources.tables import Tables, publish_batch, get_table_path
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.job import StreamJob

LEDGER_SCHEMA = """
    dataset_id string, file_state string, byte_count bigint, accepted_lines bigint,
    rejected_lines bigint, first_observed_at timestamp_ntz, last_observed_at timestamp_ntz
"""


def stream_landing_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stage each incoming source file exactly once and return the ledger of per-file outcomes."""
    return LandingFiles(Tables(spark, source), target).run(inbox)


class LandingFiles(StreamJob):
    """Appends staged readings, rejected lines, unreadable files and ledger rows to their tables."""

    streamed = (RAW_FILE,)

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return staging.parse_lines(
            staging.split_files_into_lines(files_df, self.tables[FEED_MAPPING]),
            self.tables,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df, "typed-lines")
        quarantine_path = get_quarantine_folder(self.target)
        outputs = [
            (staging.accepted_lines(parsed_df), self.target, "staged_readings"),
            (staging.rejected_lines(parsed_df), quarantine_path, "lines"),
            (staging.list_unreadable_files(parsed_df), quarantine_path, "files"),
            (_build_ledger_rows(parsed_df), self.target, "file_ledger"),
        ]
        map_concurrently(
            self.spark, lambda output: publish_batch(*output, batch_id), outputs
        )

    def result(self) -> DataFrame:
        ledger_folder = Folder(self.spark, get_table_path(self.target, "file_ledger"))
        ledger_folder.make()
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(ledger_folder.path)
            .drop("batch")
        )


def _build_ledger_rows(parsed_df: DataFrame) -> DataFrame:
    accepted_time = F.when(staging.is_accepted(), F.col("observed_at"))
    return parsed_df.groupBy("dataset_id", "file_state", "byte_count").agg(
        F.count_if(staging.is_accepted()).alias("accepted_lines"),
        F.count("reject_reason").alias("rejected_lines"),
        F.min(accepted_time).alias("first_observed_at"),
        F.max(accepted_time).alias("last_observed_at"),
    )
