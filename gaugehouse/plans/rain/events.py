"""Detection of single-gauge rain events and multi-gauge storms."""

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.aggregates import time_of_peak
from gaugehouse.functions.clock import HOUR, floor_time, epoch_hour, seconds_between
from gaugehouse.functions.geo import has_coordinates, grid_cell_columns
from gaugehouse.operators.components import connected_components
from gaugehouse.operators.joins import join_aggregates
from gaugehouse.operators.readings import full_rain_hours, get_valid_rain
from gaugehouse.operators.runs import sessionize_intervals, station_time_window
from gaugehouse.plans.rain.totals import RAIN_TOTAL_TYPE
from gaugehouse.sources.schemas import STATION
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize

MAX_EVENT_GAP = 6 * HOUR
# Radix for packing (hour, y, x) into a single node ID. It exceeds any cell coordinate range.
_BASE = 2**15
# Tile size, in hours and cells per side, for the initial local connected-components pass.
_TILE_SIDE = 32


def rain_events(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each gauge's readings into rain events with total, peak and preceding gap."""
    previous_end = F.lag("ended_at").over(station_time_window("started_at"))
    events = split_into_events(get_valid_rain(Tables(spark, source)))
    return events.withColumn(
        "pause_seconds", seconds_between(previous_end, "started_at")
    )


def split_into_events(rain: DataFrame, max_gap: timedelta = MAX_EVENT_GAP) -> DataFrame:
    """Group wet readings at most ``max_gap`` apart into events.

    ``max_gap`` must be at least an hour. Readings in the same clock hour then always belong to
    the same event, so they can be pre-aggregated by hour before sorting.
    """
    if max_gap < HOUR:
        raise ValueError("the longest pause within an event must be at least an hour")
    rainfall = F.col("rainfall_mm")
    observed_at = F.col("observed_at")
    readings = rain.filter(rainfall > 0).select(
        "station_id",
        floor_time(observed_at, HOUR).alias("run_no"),
        observed_at.alias("started_at"),
        observed_at.alias("ended_at"),
        F.lit(1).alias("wet_readings"),
        rainfall.alias("total_mm"),
        rainfall.alias("peak_mm"),
        observed_at.alias("peak_at"),
    )
    wet_hours = _aggregate_runs(readings)
    return _aggregate_runs(
        sessionize_intervals(wet_hours, "started_at", "ended_at", max_gap)
    )


def storm_tracks(spark: SparkSession, source: str, heavy_mm: int = 5) -> DataFrame:
    """Cluster heavy-rain station-hours in adjacent cells and hours, and summarize each storm."""
    tables = Tables(spark, source)
    station_cells = (
        tables[STATION]
        .filter(has_coordinates())
        .select("station_id", *grid_cell_columns())
    )
    heavy_hours = (
        full_rain_hours(get_valid_rain(tables))
        .filter(F.col("rainfall_1h_mm") >= heavy_mm)
        .join(station_cells, "station_id")
        .withColumn("hour", epoch_hour("report_hour"))
        .withColumn(
            "node", (F.col("hour") * _BASE + F.col("cell_y")) * _BASE + F.col("cell_x")
        )
    )
    heavy_hours = materialize(heavy_hours, "heavy-hours")
    earliest = F.min(F.struct("report_hour", "station_id"))
    return (
        join_aggregates(
            heavy_hours,
            connected_components(_build_adjacency_edges(heavy_hours)),
            ["node"],
            "left",
        )
        .groupBy(F.coalesce("component", "node").alias("storm"))
        .agg(
            earliest.report_hour.alias("first_hour"),
            earliest.station_id.alias("first_station_id"),
            F.max("report_hour").alias("last_hour"),
            F.count("*").alias("station_hours"),
            F.count_distinct("station_id").alias("station_count"),
            F.count_distinct("cell_y", "cell_x").alias("cell_count"),
            F.max("rainfall_1h_mm").alias("peak_1h_mm"),
        )
        .drop("storm")
    )


def _aggregate_runs(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("station_id", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("total_mm").cast(RAIN_TOTAL_TYPE).alias("total_mm"),
            F.max("peak_mm").alias("peak_mm"),
            time_of_peak(F.col("peak_mm"), F.col("peak_at")).alias("peak_at"),
        )
        .drop("run_no")
    )


def _build_adjacency_edges(heavy_hours: DataFrame) -> DataFrame:
    """Build edges between cell-hours, not stations, so dense cells do not add extra edges."""
    offsets = [
        (hour * _BASE + y) * _BASE + x for hour, y, x in product((-1, 0, 1), repeat=3)
    ]
    forward_neighbours = F.array(
        *[F.col("node") + offset for offset in offsets if offset > 0]
    )
    tile = F.array(
        *[F.floor(F.col(axis) / _TILE_SIDE) for axis in ("hour", "cell_y", "cell_x")]
    )
    nodes = heavy_hours.select("node", tile.alias("tile")).distinct()
    existing_nodes = nodes.select(F.col("node").alias("other"))
    return nodes.withColumn("other", F.explode(forward_neighbours)).join(
        existing_nodes, "other", "left_semi"
    )
