"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_peak(value: Column, time: Column) -> Column:
    """Return the earliest time of a group's maximum value, or null if all values are null."""
    return F.min_by(time, F.when(value.isNotNull(), F.struct(-value, time)))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has multiple distinct values. Unlike a variance check, it is exact."""
    return F.min(value) < F.max(value)
