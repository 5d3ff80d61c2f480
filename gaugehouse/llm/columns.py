"""Helpers for operators implemented purely as Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for all its uses in ``body``.

    Spark does not eliminate common subexpressions across lambda invocations, so a value used
    inside a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    Doubling the stride on each pass (Hillis-Steele) takes O(n log n), whereas appending to an
    accumulator array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: F.when(
                index >= stride, combine(F.get(acc, index - stride), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
