"""Generators for regular series and time grids, with deterministic fault injection."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import add_steps
from gaugehouse.functions.scalars import first_matching_label, integer_divide

ROWS_PER_TASK = 1_000_000
VERIFIED_CODE = "V"
MISSING_CODE = "M"


def generate_ordinals(spark: SparkSession, num_rows: int) -> DataFrame:
    """Return ``ordinal`` values in ``[0, num_rows)``, scaling the partition count with the size."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(num_rows, numPartitions=num_partitions).toDF("ordinal")


def build_time_grid(
    spark: SparkSession,
    num_stations: int,
    start: datetime,
    step: timedelta,
    num_slots: int,
) -> DataFrame:
    """Return one row per ``station_no`` (1-based) and ``slot`` (0-based), with its ``observed_at``.

    ``ordinal`` is ordered by slot, then station. Both are derived from it by integer division and
    modulo, so the grid needs neither a join nor a shuffle.
    """
    ordinal = F.col("ordinal")
    return (
        generate_ordinals(spark, num_stations * num_slots)
        .withColumns(
            {
                "station_no": ordinal % num_stations + 1,
                "slot": integer_divide(ordinal, num_stations),
            }
        )
        .withColumn("observed_at", add_steps(start, F.col("slot"), step))
    )


def label_every_nth(periods: Mapping[str, int], default_label: str) -> Column:
    """Return the first label whose period divides the row's ``ordinal``, else ``default_label``."""
    conditions = {
        label: F.col("ordinal") % period == 0 for label, period in periods.items()
    }
    return first_matching_label(conditions, default_label)


def inject_faults(
    df: DataFrame, periods: Mapping[str, int], measure_columns: Sequence[str]
) -> DataFrame:
    """Assign ``quality_code`` by ``periods`` and null out ``measure_columns`` in rows coded missing."""
    is_present = F.col("quality_code") != MISSING_CODE
    return df.withColumn(
        "quality_code", label_every_nth(periods, VERIFIED_CODE)
    ).withColumns({name: F.when(is_present, F.col(name)) for name in measure_columns})
