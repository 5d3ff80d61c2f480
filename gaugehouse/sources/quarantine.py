"""Quarantine tables, which store rejected rows in full along with the rejection ``reason``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.sources.folders import Folder, finish_publishing, publishing
from gaugehouse.sources.schemas import TableSpec
from gaugehouse.sources.tables import get_table_path


def get_quarantine_folder(folder: str) -> str:
    """Return the quarantine folder for the tables in ``folder``."""
    return f"{folder}/quarantine"


def get_quarantine_path(folder: str, name: str) -> str:
    """Return the path of the named table's quarantine table."""
    return get_table_path(get_quarantine_folder(folder), name)


def has_quarantine(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    """Return whether a load has written the table's quarantine, even an empty one."""
    finish_publishing(Folder(spark, get_quarantine_folder(folder)))
    table_folder = Folder(spark, get_quarantine_path(folder, spec.name))
    finish_publishing(table_folder)
    return any(entry.endswith(".parquet") for entry in table_folder.entries())


def read_quarantine(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table's rejected rows, with their ``reason`` and ``row_count``."""
    reader = spark.read.schema(f"{spec.schema}, reason string, row_count bigint")
    return reader.parquet(get_quarantine_path(folder, spec.name))


def append_to_quarantine(rejected_df: DataFrame, folder: str, spec: TableSpec) -> None:
    """Deduplicate rejected rows and append those that are not already quarantined."""
    spark = rejected_df.sparkSession
    rejected_df = rejected_df.groupBy(rejected_df.columns).agg(
        F.count("*").alias("row_count")
    )
    if has_quarantine(spark, folder, spec):
        row_struct = F.struct(*spec.columns).alias("whole")
        existing_df = read_quarantine(spark, folder, spec).select(row_struct)
        rejected_df = (
            rejected_df.select("*", row_struct)
            .join(existing_df, "whole", "left_anti")
            .drop("whole")
        )
    with publishing(
        spark, get_quarantine_path(folder, spec.name), append=True
    ) as staging_path:
        rejected_df.write.mode("append").parquet(staging_path)
