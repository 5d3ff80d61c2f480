"""Geospatial expressions. Coordinates are decimal degrees with six decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 10


def has_coordinates() -> Column:
    """Return whether a station has coordinates; (0, 0) is the sentinel for a missing location."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


def grid_cell_columns() -> list[Column]:
    """Return ``cell_y`` and ``cell_x``, the indices of a station's 0.1-degree grid cell."""
    return [
        F.floor(F.col(coord_col) * CELLS_PER_DEGREE).cast("int").alias(cell_col)
        for cell_col, coord_col in (("cell_y", "latitude"), ("cell_x", "longitude"))
    ]


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two ``latitude``/``longitude`` structs.

    Coordinates are subtracted as decimals, so symmetric neighbours get exactly equal distances.
    """

    def haversine(field: str) -> Column:
        return F.sin(F.radians(F.abs(destination[field] - origin[field])) / 2) ** 2

    cos_lat_product = F.cos(F.radians(origin.latitude)) * F.cos(
        F.radians(destination.latitude)
    )
    half_chord = F.sqrt(
        F.abs(haversine("latitude") + cos_lat_product * haversine("longitude"))
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def cartesian_km(point: Column) -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z``, which are continuous at the poles and date line."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def z_order(point: Column) -> Column:
    """Return the Z-order (Morton) code of a point, so that nearby points tend to sort together."""

    def spread_bits(degrees: Column) -> Column:
        """Interleave the bits with zeros by parsing the binary digits as base 4."""
        microdegrees = ((degrees + 1000) * 1_000_000).cast("bigint")
        return F.conv(F.bin(microdegrees), 4, 10).cast("bigint")

    return spread_bits(point.latitude) * 2 + spread_bits(point.longitude)
