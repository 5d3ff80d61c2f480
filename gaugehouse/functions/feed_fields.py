"""Strict, exact parsing of timestamp and numeric fields in source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import (
    from_fixed_point,
    integer_divide,
    to_fixed_point,
)

# Maps each datetime pattern token to the regex group that captures its digits.
_TIME_FIELD_PATTERNS = {
    "yyyy": "(?<y>(?!0000)[0-9]{4})",
    "MM": "(?<M>[0-9]{2})",
    "dd": "(?<d>[0-9]{2})",
    "HH": "(?<H>[0-9]{2})",
    "mm": "(?<m>[0-9]{2})",
    "ss": "(?<s>[0-9]{2})",
}
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_FACTOR_DECIMALS = 4
# A fraction with this many digits can be multiplied by any unit factor without bigint overflow.
_MAX_SHORT_FRACTION_DIGITS = 9


def compile_time_format(pattern: Column) -> Column:
    """Prepare a pattern such as ``dd/MM/yyyy HH:mm`` for :func:`parse_time`, once per feed."""
    regex = pattern
    for token, capture_group in _TIME_FIELD_PATTERNS.items():
        regex = F.replace(regex, F.lit(token), F.lit(rf"\E{capture_group}\Q"))
    seconds_suffix = F.when(pattern.contains("ss"), ":${s}").otherwise("")
    return F.struct(
        F.concat(F.lit(r"(?s)\A(?:\Q"), regex, F.lit(r"\E|.*)\z")).alias("regex"),
        F.concat(F.lit("${y}-${M}-${d} ${H}:${m}"), seconds_suffix).alias("iso_order"),
    )


def parse_time(text: Column, time_format: Column) -> Column:
    """Parse a timestamp in exactly ``time_format``. Malformed or invalid timestamps return null.

    Spark's built-in parsers either fail the job on bad input or depend on the session time zone.
    """
    return F.regexp_replace(text, time_format.regex, time_format.iso_order).try_cast(
        "timestamp_ntz"
    )


def parse_scaled_decimal(text: Column, factor: Column) -> Column:
    """Parse a decimal string of any length, multiply by a unit factor and truncate to 4 decimals.

    Rounding the result to fewer decimals matches rounding the exact product. Returns null on
    overflow and for text with a plus sign, an exponent or non-ASCII digits.
    """
    multiplier = to_fixed_point(factor, _FACTOR_DECIMALS)
    unsigned = F.replace(text, F.lit("-"))
    int_part = F.substring_index(unsigned, ".", 1)
    scaled_int = F.try_multiply(int_part.try_cast("bigint"), multiplier)
    scaled_fraction = _multiply_by_fraction(
        multiplier, F.substr(unsigned, F.length(int_part) + 2)
    )
    magnitude = F.when(multiplier == 0, 0).otherwise(
        F.try_add(scaled_int, scaled_fraction)
    )
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        from_fixed_point(magnitude * sign, _FACTOR_DECIMALS),
    )


def _multiply_by_fraction(multiplier: Column, digits: Column) -> Column:
    """Return the integer part of ``multiplier * 0.digits``, using long multiplication if needed."""
    padded = F.rpad(digits, _MAX_SHORT_FRACTION_DIGITS, "0").cast("bigint")
    fast_path = integer_divide(padded * multiplier, 10**_MAX_SHORT_FRACTION_DIGITS)
    slow_path = F.aggregate(
        F.split(F.reverse(digits), ""),
        F.lit(0).cast("bigint"),
        lambda carry, digit: integer_divide(
            carry + digit.cast("bigint") * multiplier, 10
        ),
    )
    return F.when(F.length(digits) <= _MAX_SHORT_FRACTION_DIGITS, fast_path).otherwise(
        slow_path
    )
