"""Nearest-neighbour search and rainfall cross-checks between stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.geo import has_coordinates
from gaugehouse.operators.neighbours import find_nearest_neighbours
from gaugehouse.operators.readings import full_rain_days, get_valid_rain
from gaugehouse.session import run_concurrently
from gaugehouse.sources.schemas import STATION
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize

NEIGHBOUR_COUNT = 3
MIN_REPORTING_NEIGHBOURS = 2


def nearest_stations(
    spark: SparkSession, source: str, count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Find the nearest neighbours of each station with coordinates, for fallback and cross-checks."""
    return find_nearest_neighbours(Tables(spark, source)[STATION], count)


def neighbour_rain_check(
    spark: SparkSession, source: str, wet_mm: int = 5
) -> DataFrame:
    """Compare each gauge's daily rainfall with that of its three nearest neighbours.

    A gauge is flagged as ``looks_blocked`` if it recorded no rain on a day when at least two
    neighbours have a daily total and each of those totals is ``wet_mm`` or more.
    """
    tables = Tables(spark, source)
    neighbour_mm = F.col("neighbour_mm")
    daily_rain, neighbours = run_concurrently(
        spark,
        lambda: materialize(full_rain_days(get_valid_rain(tables)), "daily-rain"),
        lambda: find_nearest_neighbours(tables[STATION], NEIGHBOUR_COUNT),
    )
    neighbour_daily_rain = daily_rain.withColumnsRenamed(
        {"station_id": "neighbour_id", "rainfall_mm": "neighbour_mm"}
    )
    neighbours_had_rain = (F.count(neighbour_mm) >= MIN_REPORTING_NEIGHBOURS) & (
        F.min(neighbour_mm) >= wet_mm
    )
    return (
        daily_rain.join(
            tables[STATION].filter(has_coordinates()), "station_id", "left_semi"
        )
        .join(neighbours, "station_id", "left")
        .join(neighbour_daily_rain, ["neighbour_id", "rain_date"], "left")
        .groupBy("station_id", "rain_date", "rainfall_mm")
        .agg(
            F.count(neighbour_mm).cast("int").alias("neighbour_count"),
            F.avg(neighbour_mm.cast("double")).alias("neighbour_mean_mm"),
            ((F.col("rainfall_mm") == 0) & neighbours_had_rain).alias("looks_blocked"),
        )
    )
