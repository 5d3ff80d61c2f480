"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Readings use ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such values through the session time zone, which shifts them around DST transitions, so
the library uses these expressions instead.
"""

import math
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

TimeLike = Column | str | datetime


def to_timestamp_ntz(time: TimeLike) -> Column:
    """Return a column, column name or naive ``datetime`` as a ``timestamp_ntz`` column."""
    if isinstance(time, datetime):
        return F.lit(time.isoformat()).cast("timestamp_ntz")
    return F.col(time) if isinstance(time, str) else time


def floor_time(time: TimeLike, step: timedelta) -> Column:
    """Round ``time`` down to the start of its time bucket of length ``step``.

    Uses a tumbling window, which Spark computes with integer arithmetic. Like any time window,
    it can appear only once per projection and drops rows with a null timestamp.
    """
    return F.window(to_timestamp_ntz(time), f"{step.total_seconds():.0f} seconds").start


def floor_time_nullable(time: TimeLike, step: timedelta) -> Column:
    """Like :func:`floor_time`, but keeps null timestamps. Also limited to one per projection."""
    non_null_time = F.coalesce(to_timestamp_ntz(time), to_timestamp_ntz(EPOCH))
    return F.when(to_timestamp_ntz(time).isNotNull(), floor_time(non_null_time, step))


def truncate_to_hour(time: TimeLike) -> Column:
    """Truncate a timestamp to the hour. Slower than a time window, but keeps null timestamps."""
    midnight = to_timestamp_ntz(time).cast("date").cast("timestamp_ntz")
    return add_steps(midnight, F.hour(to_timestamp_ntz(time)), HOUR)


def start_of_hour(time: datetime) -> datetime:
    """Truncate a Python ``datetime`` to the hour."""
    return time.replace(minute=0, second=0, microsecond=0)


def is_in_hours(time: TimeLike, hours: Collection[datetime]) -> Column:
    """Return whether ``time`` is in any of ``hours``, using ranges for Parquet filter pushdown."""
    hours = set(hours)
    starts = sorted(hour for hour in hours if hour - HOUR not in hours)
    ends = sorted(hour + HOUR for hour in hours if hour + HOUR not in hours)
    predicates = [is_within(time, start, end) for start, end in zip(starts, ends)] or [
        F.lit(False)
    ]
    # OR the predicates pairwise so the expression tree stays shallow even with many ranges.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def is_within(time: TimeLike, start: TimeLike, end: TimeLike) -> Column:
    """Return whether ``time`` is in the half-open interval ``[start, end)``."""
    return (to_timestamp_ntz(time) >= to_timestamp_ntz(start)) & (
        to_timestamp_ntz(time) < to_timestamp_ntz(end)
    )


def add_steps(time: TimeLike, num_steps: Column, step: timedelta) -> Column:
    """Add ``num_steps`` intervals of length ``step`` to ``time``."""
    return to_timestamp_ntz(time) + F.lit(step) * num_steps


def seconds_between(start: TimeLike, end: TimeLike) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (to_timestamp_ntz(end) - to_timestamp_ntz(start)).cast("bigint")


def steps_between(start: TimeLike, end: TimeLike, step: timedelta) -> Column:
    """Return the number of steps from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / step.total_seconds())


def count_slots(start: datetime, end: datetime, step: timedelta) -> int:
    """Return the number of time slots of length ``step`` that start in ``[start, end)``."""
    if end <= start:
        raise ValueError(f"the period from {start} to {end} is empty")
    return math.ceil((end - start) / step)


def epoch_hour(time: TimeLike) -> Column:
    """Return whole hours since the epoch, for use in range-based window frames."""
    return steps_between(EPOCH, time, HOUR)


def format_iso_timestamp(time: TimeLike) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-02-27T09:15:00``."""
    return F.replace(to_timestamp_ntz(time).cast("string"), F.lit(" "), F.lit("T"))
