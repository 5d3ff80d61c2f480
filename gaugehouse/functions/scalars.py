"""General-purpose scalar expressions."""

from collections.abc import Mapping
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true. A null condition does not match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Coalesce a null boolean to false."""
    return F.coalesce(condition, F.lit(False))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact, truncating integer division; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Convert a decimal to a fixed-point integer, e.g. metres to millimetres with 3 decimals."""
    return (value * 10**decimals).cast("bigint")


def from_fixed_point(value: Column, decimals: int) -> Column:
    """Convert a fixed-point integer to a decimal; the inverse of :func:`to_fixed_point`."""
    return value * F.lit(Decimal(1).scaleb(-decimals))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(F.length(text) == F.octet_length(text), F.upper(text)).otherwise(
        translated
    )
