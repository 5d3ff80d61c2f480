"""Split each station's time series into consecutive runs (gaps and islands).

These windows are partitioned by station only, so callers should first reduce the input to at most
one row per station-hour.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, add_steps, steps_between
from gaugehouse.functions.scalars import is_true


def station_time_window(*order: Column | str) -> WindowSpec:
    """Return a window partitioned by station and ordered by the given time columns."""
    return Window.partitionBy("station_id").orderBy(*order)


def assign_run_numbers(
    df: DataFrame, window: WindowSpec, continues: Column
) -> DataFrame:
    """Add ``run_no``, which increments at every row where ``continues`` is false or null."""
    return (
        df.withColumn("_starts_run", ~is_true(continues))
        .withColumn("run_no", F.count_if("_starts_run").over(window))
        .drop("_starts_run")
    )


def sessionize_intervals(
    intervals: DataFrame, start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Assign the same ``run_no`` to intervals that overlap or are at most ``max_gap`` apart."""
    window = station_time_window(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return assign_run_numbers(
        intervals, window, F.col(start) <= max_previous_end + max_gap
    )


def lag_one_hour(value: Column | str, time: str) -> Column:
    """In an hourly series, return the station's value exactly one hour earlier, or null."""
    window = station_time_window(time)
    return F.when(
        F.lag(time).over(window) == F.col(time) - HOUR, F.lag(value).over(window)
    )


def lead_one_hour(value: Column | str, time: str) -> Column:
    """In an hourly series, return the station's value exactly one hour later, or null."""
    window = station_time_window(time)
    return F.when(
        F.lead(time).over(window) == F.col(time) + HOUR, F.lead(value).over(window)
    )


def forward_fill_hours(series: DataFrame, time: str) -> DataFrame:
    """Forward-fill each row of an hourly series over the missing hours up to the station's next row.

    ``time`` advances by one hour per filled row. ``hours_since`` is the offset from the original
    row (0 for that row), and ``hours_apart`` is the distance from the original row to the next.
    All rows of a station end up in one partition.
    """
    hours_to_next = steps_between(
        time, F.lead(time).over(station_time_window(time)), HOUR
    )
    return (
        series.withColumn(
            "hours_apart", F.coalesce(hours_to_next, F.lit(1)).cast("int")
        )
        .withColumn(
            "hours_since", F.explode(F.sequence(F.lit(0), F.col("hours_apart") - 1))
        )
        .withColumn(time, add_steps(time, F.col("hours_since"), HOUR))
    )
