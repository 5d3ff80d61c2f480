"""Business rules for the situation report, as column expressions evaluated per station-hour."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import (
    first_matching_label,
    from_fixed_point,
    is_true,
    to_fixed_point,
)

# Each label applies when the channel fill exceeds this percentage; highest band first.
LEVEL_BAND_THRESHOLDS = {"HIGH": 70, "NORMAL": 30, "LOW": 10}
# All situation labels, in order of precedence.
SITUATIONS = (
    "NO_DATA",
    "DATUM_MISMATCH",
    "OVER_BANK",
    "HIGH",
    "NORMAL",
    "LOW",
    "CRITICAL_LOW",
)
RAIN_READINGS_PER_HOUR = 4


def null_if_unusable(value: Column, is_usable: Column) -> Column:
    """Null out a value rejected by the quality policy, so that its row is still counted."""
    return F.when(is_usable, value)


def channel_fill(level: Column, riverbed: Column, bank: Column) -> Column:
    """Return the channel fill in hundredths of a percent, or null if the channel depth is zero.

    Computed as a single division of integer millimetres. Unlike dividing metres, this is exact
    at band thresholds and rounding ties, and it is much cheaper than decimal arithmetic.
    """
    return F.try_divide(
        to_fixed_point(level - riverbed, 3) * 10_000, to_fixed_point(bank - riverbed, 3)
    )


def capacity_percent(fill: Column) -> Column:
    """Convert a channel fill to a percentage, rounded half away from zero; null on overflow."""
    hundredths = (fill + F.signum(fill) / 2).cast("bigint")
    return from_fixed_point(hundredths, 2).try_cast("decimal(8,2)")


def is_datum_mismatch(reported: Column, expected: Column) -> Column:
    """Return whether the reported vertical datum is not the expected one; null if unknown."""
    return reported != expected


def classify_level_band(
    level: Column,
    bank: Column,
    fill: Column,
    thresholds: Mapping[str, int] = LEVEL_BAND_THRESHOLDS,
) -> Column:
    """Classify a valid level by its unrounded fill. A null fill falls back to ``CRITICAL_LOW``."""
    conditions = {label: fill > 100 * percent for label, percent in thresholds.items()}
    return first_matching_label(
        {"OVER_BANK": level > bank, **conditions}, otherwise="CRITICAL_LOW"
    )


def classify_situation(
    is_usable: Column, datum_mismatch: Column, band: Column
) -> Column:
    """Return the level band, unless the quality flag or a datum mismatch invalidates the level."""
    return F.coalesce(
        first_matching_label({"NO_DATA": ~is_usable, "DATUM_MISMATCH": datum_mismatch}),
        band,
    )


def is_rain_complete(
    reading_count: Column,
    usable_count: Column,
    expected_count: int = RAIN_READINGS_PER_HOUR,
) -> Column:
    """Return whether an hour has exactly the expected number of rain readings, all usable."""
    return (reading_count == expected_count) & (usable_count == expected_count)


def is_complete(
    rain_complete: Column, is_usable: Column, datum_mismatch: Column
) -> Column:
    """Return whether rain is complete and the level is usable with a matching datum. Never null."""
    return is_true(rain_complete & is_usable & ~datum_mismatch)
