"""Water level response to rainfall at the same station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.aggregates import time_of_peak, has_multiple_values
from gaugehouse.functions.clock import HOUR, epoch_hour
from gaugehouse.operators.readings import (
    full_rain_hours,
    good_levels,
    get_valid_rain,
    combine_levels_and_rain,
)
from gaugehouse.operators.runs import lag_one_hour, station_time_window
from gaugehouse.plans.rain.events import split_into_events
from gaugehouse.sources.tables import Tables

# How far to search before a rain event for its starting level, and after it for its crest.
LEVEL_LOOKBACK = 3 * HOUR
CREST_SEARCH_WINDOW = 12 * HOUR


def rain_to_level_lag(
    spark: SparkSession, source: str, max_lag_hours: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each station's hourly rise with its rain 0 to ``max_lag_hours`` hours earlier.

    One shuffle by station co-locates both series, so the lagged pairs are built and aggregated
    within each partition.
    """
    tables = Tables(spark, source)
    level = F.col("level")
    hourly_df = (
        combine_levels_and_rain(
            good_levels(tables), full_rain_hours(get_valid_rain(tables))
        )
        .withColumn("rise", (level - lag_one_hour(level, "report_hour")).cast("double"))
        .withColumn("hour", epoch_hour("report_hour"))
    )
    lag_window = station_time_window("hour").rangeBetween(-max_lag_hours, 0)
    rain, rise = F.col("earlier.rain"), F.col("rise")
    pearson = F.try_divide(
        F.covar_pop(rain, rise), F.stddev_pop(rain) * F.stddev_pop(rise)
    )
    lag = (F.col("hour") - F.col("earlier.hour")).cast("int")
    return (
        hourly_df.withColumn(
            "recent", F.collect_list(F.struct("hour", "rain")).over(lag_window)
        )
        .filter(rise.isNotNull())
        .select("station_id", "hour", "rise", F.explode("recent").alias("earlier"))
        .filter(rain.isNotNull())
        .groupBy("station_id", lag.alias("lag_hours"))
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                has_multiple_values(rain) & has_multiple_values(rise), pearson
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def storm_level_response(
    spark: SparkSession, source: str, min_total_mm: int = 10
) -> DataFrame:
    """Return the starting level and crest for each rain event of at least ``min_total_mm``.

    Each event is exploded into the hours of its search range, which turns a range join into an
    equi-join.
    """
    tables = Tables(spark, source)
    level = F.col("water_level_m_msl")
    observed_at = F.col("observed_at")
    started_at = F.col("started_at")
    search_start = started_at - LEVEL_LOOKBACK
    search_end = F.col("ended_at") + CREST_SEARCH_WINDOW
    event_hours = (
        split_into_events(get_valid_rain(tables))
        .filter(F.col("total_mm") >= min_total_mm)
        .withColumn(
            "hour",
            F.explode(F.sequence(epoch_hour(search_start), epoch_hour(search_end))),
        )
    )
    levels = good_levels(tables).withColumn("hour", epoch_hour(observed_at))
    level_after = F.when(observed_at > started_at, level)
    return (
        event_hours.join(levels, ["station_id", "hour"], "left")
        .groupBy("station_id", "started_at", "ended_at", "total_mm")
        .agg(
            F.max_by(
                level,
                F.when(observed_at.between(search_start, started_at), observed_at),
            ).alias("level_before"),
            F.max(level_after).alias("crest_level"),
            time_of_peak(level_after, observed_at).alias("crest_at"),
        )
        .withColumn("rise_m", F.col("crest_level") - F.col("level_before"))
    )
