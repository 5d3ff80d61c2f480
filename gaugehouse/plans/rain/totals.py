"""Rain totals over time windows and over basins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import DAY, EPOCH, HOUR, seconds_between
from gaugehouse.functions.scalars import from_fixed_point, to_fixed_point
from gaugehouse.operators.readings import (
    full_rain_hours,
    get_valid_rain,
    get_stations_in_lookup,
)
from gaugehouse.sources.schemas import BASIN
from gaugehouse.sources.tables import Tables

RAIN_TOTAL_TYPE = "decimal(18,2)"
TRAILING_WINDOWS = {"rain_1h_mm": HOUR, "rain_3h_mm": 3 * HOUR, "rain_24h_mm": DAY}
_BLOCK_DURATION = 7 * DAY


def rolling_rain_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute trailing 1, 3 and 24-hour rain totals at each valid reading, for flood warnings.

    To limit skew, each station is partitioned into weekly blocks with a one-day lookback overlap.
    Each total is the difference of two running sums, so its cost does not depend on the number
    of readings in the window.
    """
    epoch_second = F.col("second")
    block_bounds = [
        F.floor(
            (epoch_second + offset.total_seconds()) / _BLOCK_DURATION.total_seconds()
        )
        for offset in (timedelta(0), DAY)
    ]
    block_window = Window.partitionBy("station_id", "block").orderBy("second")

    def trailing_sum(value: Column, duration: timedelta) -> Column:
        expired_window = block_window.rangeBetween(
            Window.unboundedPreceding, -int(duration.total_seconds())
        )
        return F.sum(value).over(block_window) - F.coalesce(
            F.sum(value).over(expired_window), F.lit(0)
        )

    totals = {
        name: from_fixed_point(trailing_sum(F.col("hundredths"), duration), 2).cast(
            RAIN_TOTAL_TYPE
        )
        for name, duration in TRAILING_WINDOWS.items()
    }
    return (
        get_valid_rain(Tables(spark, source))
        .withColumn("second", seconds_between(EPOCH, "observed_at"))
        .withColumn("hundredths", to_fixed_point(F.col("rainfall_mm"), 2))
        .select("*", F.posexplode(F.sequence(*block_bounds)).alias("lent", "block"))
        .withColumns({**totals, "readings_24h": trailing_sum(F.lit(1), DAY)})
        .filter("lent = 0")
        .select("station_id", "observed_at", *totals, "readings_24h")
    )


def basin_areal_rainfall(spark: SparkSession, source: str) -> DataFrame:
    """Average each hour's rain over a basin's gauges, with the running total of those means.

    Only gauge-hours with all four readings count, so missing data is not treated as zero rain.
    """
    tables = Tables(spark, source)
    rain = F.col("rainfall_1h_mm")
    cumulative_window = Window.partitionBy("basin_code").orderBy("report_hour")
    return (
        full_rain_hours(get_valid_rain(tables))
        .join(get_stations_in_lookup(tables, BASIN), "station_id")
        .groupBy("basin_code", "report_hour")
        .agg(
            F.count("*").alias("gauge_count"),
            F.count_if(rain > 0).alias("wet_gauges"),
            (F.sum(rain).cast("double") / F.count("*")).alias("mean_rain_mm"),
            F.max(rain).alias("max_rain_mm"),
        )
        .withColumn("cumulative_mm", F.sum("mean_rain_mm").over(cumulative_window))
    )


def wettest_stations_per_basin(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return each basin's top stations by daily rain in complete hours; ties go to the lower ID."""
    tables = Tables(spark, source)
    rank_window = Window.partitionBy("basin_code", "rain_date").orderBy(
        F.desc("rainfall_mm"), "station_id"
    )
    return (
        full_rain_hours(get_valid_rain(tables))
        .groupBy("station_id", F.col("report_hour").cast("date").alias("rain_date"))
        .agg(
            F.sum("rainfall_1h_mm").cast(RAIN_TOTAL_TYPE).alias("rainfall_mm"),
            F.count("*").cast("int").alias("counted_hours"),
        )
        .filter("rainfall_mm > 0")
        .join(get_stations_in_lookup(tables, BASIN, "station_code"), "station_id")
        .select(
            "basin_code",
            "rain_date",
            F.row_number().over(rank_window).alias("rain_rank"),
            "station_id",
            "station_code",
            "rainfall_mm",
            "counted_hours",
        )
        .filter(F.col("rain_rank") <= count)
    )
