"""Stage source files, first as normalized text and then as typed readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators import staging
from gaugehouse.session import run_concurrently
from gaugehouse.sources.csv_files import write_csv
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.landing_zone import open_landing_tables
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import FEED_MAPPING, RAW_FILE
from gaugehouse.sources.tables import Tables, publish_table, get_table_path
from gaugehouse.sources.workspace import materialize, new_work_folder


def stage_raw_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Normalize files with mixed encodings, delimiters and headers into one table of text fields.

    The lines are written to ``<target>/staging`` as UTF-8 CSV with a common header. Files with no
    data lines are recorded, with the reason, in the ``skipped_files`` table.
    """
    target = target or new_work_folder(spark, "staging")
    tables = open_landing_tables(spark, source, landing, target)
    raw_lines = staging.split_files_into_lines(tables[RAW_FILE], tables[FEED_MAPPING])
    raw_lines = materialize(raw_lines.drop("line"), "lines")
    data_lines = raw_lines.filter(staging.is_data_line()).select(
        "dataset_id", "line_no", "well_formed", *staging.TEXT_COLUMNS
    )
    skipped_files = (
        raw_lines.groupBy("dataset_id", F.col("file_state").alias("reason"))
        .agg(F.count_if(staging.is_data_line()).alias("data_lines"))
        .filter("data_lines = 0")
        .drop("data_lines")
        .replace("staged", "header_only", "reason")
    )
    with publishing(spark, target) as staging_dir:
        run_concurrently(
            spark,
            lambda: write_csv(data_lines, f"{staging_dir}/staging"),
            lambda: skipped_files.write.parquet(
                get_table_path(staging_dir, "skipped_files")
            ),
        )
    return data_lines


def stage_observations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Parse each line using its feed's units, time conventions and sentinel values.

    Accepted lines are written to ``staged_readings``; the rest are quarantined with a reject reason.
    """
    target = target or new_work_folder(spark, "staging")
    tables = open_landing_tables(spark, source, landing, target)
    parsed_lines = stage_files(tables[RAW_FILE], tables, target)
    return parsed_lines.filter(staging.is_data_line()).select(
        *staging.OBSERVATION_COLUMNS, "reject_reason"
    )


def stage_files(files: DataFrame, tables: Tables, target: str) -> DataFrame:
    """Parse ``files``, write the accepted and rejected lines separately, and return all lines."""
    raw_lines = staging.split_files_into_lines(files, tables[FEED_MAPPING])
    parsed_lines = materialize(staging.parse_lines(raw_lines, tables), "typed-lines")
    run_concurrently(
        tables.spark,
        lambda: publish_table(
            staging.accepted_lines(parsed_lines), target, "staged_readings"
        ),
        lambda: publish_table(
            staging.rejected_lines(parsed_lines), get_quarantine_folder(target), "lines"
        ),
    )
    return parsed_lines
