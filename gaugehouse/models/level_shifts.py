"""Detect and correct level shifts (step changes) caused by displaced water level sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import epoch_hour
from gaugehouse.models.slip_search import SHIFTS_SCHEMA, detect_level_shifts
from gaugehouse.operators.readings import (
    good_levels,
    get_valid_rain,
    combine_levels_and_rain,
    aggregate_rain_by_hour,
)
from gaugehouse.operators.rules import join_rules
from gaugehouse.operators.runs import station_time_window
from gaugehouse.sources.tables import Tables

SHIFT_TYPE = "decimal(10,3)"


def level_shift_detection(
    spark: SparkSession, source: str, min_shift_m: float = 0.3
) -> DataFrame:
    """Return each sensor level shift of at least ``min_shift_m``, with supporting evidence.

    ``shifted_at`` is the time of the first affected reading, and ``total_shift_m`` is the
    cumulative offset to subtract from the station's levels until its next shift.
    ``natural_limit_m`` is the largest step the river could have made naturally at that point.
    Shifts during a steep flood or a long outage are not detected.
    """
    tables = Tables(spark, source)
    return (
        combine_levels_and_rain(
            good_levels(tables), aggregate_rain_by_hour(get_valid_rain(tables))
        )
        .withColumns(
            {"hour": epoch_hour("report_hour"), "level": F.col("level").cast("double")}
        )
        .groupBy("station_id")
        .applyInArrow(
            lambda series: detect_level_shifts(min_shift_m, series), SHIFTS_SCHEMA
        )
        .withColumn("shift_m", F.col("step").cast(SHIFT_TYPE))
        .select(
            "station_id",
            "shifted_at",
            "shift_m",
            F.sum("shift_m")
            .over(station_time_window("shifted_at"))
            .cast(SHIFT_TYPE)
            .alias("total_shift_m"),
            F.col("limit").cast(SHIFT_TYPE).alias("natural_limit_m"),
            "later_levels",
        )
    )


def level_shift_correction(
    spark: SparkSession, source: str, min_shift_m: float = 0.3
) -> DataFrame:
    """Correct each valid reading after a level shift by subtracting the cumulative offset."""
    shift_periods = level_shift_detection(spark, source, min_shift_m).select(
        "station_id",
        F.col("shifted_at").alias("effective_from"),
        F.lead("shifted_at")
        .over(station_time_window("shifted_at"))
        .alias("effective_to"),
        "total_shift_m",
    )
    level = F.col("water_level_m_msl")
    corrected = (
        (level - F.col("total_shift_m")).cast(SHIFT_TYPE).alias("corrected_level")
    )
    return join_rules(good_levels(Tables(spark, source)), shift_periods).select(
        "station_id", "observed_at", "water_level_id", level, "total_shift_m", corrected
    )
