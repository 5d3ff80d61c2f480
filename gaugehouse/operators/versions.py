"""Deduplicate multiple versions of the same reading.

A gauge may send a reading twice, or correct it later under a new id. Keeping one row per key is
safe for hot keys: Spark plans a filter on a rank as a partial group limit, so each task emits a
single row per key before the shuffle, regardless of the number of duplicates.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, floor_time, to_timestamp_ntz
from gaugehouse.functions.scalars import is_true
from gaugehouse.operators.joins import is_hot_key
from gaugehouse.sources.schemas import READING_KEY, TableSpec


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorting by the ``order`` columns ascending with nulls first."""
    return _get_top_row_per_key(rows, key, [F.desc(name) for name in order])


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorting by the ``order`` columns ascending with nulls first."""
    return _get_top_row_per_key(rows, key, [F.asc(name) for name in order])


def get_arrival_order(spec: TableSpec) -> list[str]:
    """Return the columns that order a reading's versions: arrival time (nulls first), then id."""
    return ["received_at", spec.id_column]


def has_key() -> Column:
    """Check whether a reading has a non-null station id and observation time."""
    return F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()


def is_within_grace_period(grace: timedelta) -> Column:
    """Check whether a reading arrived at most ``grace`` after its hour ended; false if unknown.

    The expression contains a time window, so add it as a column before filtering on it.
    """
    return is_true(
        F.col("received_at") <= floor_time("observed_at", HOUR) + (HOUR + grace)
    )


def get_latest_readings(readings: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply corrections by keeping the latest version per station and time, even if invalid."""
    return last_per_key(
        readings.filter(has_key()), READING_KEY, get_arrival_order(spec)
    )


def deduplicate_hot_keys(readings: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop readings with a null key, and reduce each hot key to its latest version.

    Other keys keep their duplicates. The result can be shuffled by key without skew.
    """
    readings = readings.filter(has_key())
    is_hot = is_hot_key(readings, READING_KEY)
    return readings.filter(~is_hot).unionByName(
        get_latest_readings(readings.filter(is_hot), spec)
    )


def split_by_arrival(
    readings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows received before ``cutoff`` or at an unknown time, and the rest."""
    received_at = F.col("received_at")
    before_cutoff = readings.filter(
        received_at.isNull() | (received_at < to_timestamp_ntz(cutoff))
    )
    return before_cutoff, readings.filter(received_at >= to_timestamp_ntz(cutoff))


def _get_top_row_per_key(
    rows: DataFrame, key: Sequence[str], order: list[Column]
) -> DataFrame:
    # Reverse the key so its time column leads: input is nearly in time order, so it sorts faster.
    rank = F.row_number().over(Window.partitionBy(*reversed(key)).orderBy(order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
