"""Sensor fault detection and gap interpolation for water level readings."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import (
    first_matching_label,
    from_fixed_point,
    to_fixed_point,
)
from gaugehouse.operators import kernels
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.readings import good_levels
from gaugehouse.operators.runs import (
    forward_fill_hours,
    lead_one_hour,
    lag_one_hour,
    assign_run_numbers,
    station_time_window,
)
from gaugehouse.operators.versions import get_latest_readings
from gaugehouse.sources.schemas import METRES_TYPE, STATION, WATER_LEVEL
from gaugehouse.sources.tables import Tables


def level_sensor_checks(
    spark: SparkSession,
    source: str,
    spike_m: Decimal = Decimal("0.5"),
    stuck_hours: int = 6,
) -> DataFrame:
    """Find valid levels that spike relative to both neighbours or stay constant for hours."""
    level = F.col("water_level_m_msl")
    prev_level = F.col("before")
    next_level = F.col("after")
    levels = good_levels(Tables(spark, source)).withColumns(
        {
            "before": lag_one_hour(level, "observed_at"),
            "after": lead_one_hour(level, "observed_at"),
        }
    )
    is_peak = (level - prev_level > spike_m) & (level - next_level > spike_m)
    is_dip = (prev_level - level > spike_m) & (next_level - level > spike_m)
    run_hours = F.count("*").over(Window.partitionBy("station_id", "run_no"))
    finding = first_matching_label(
        {"spike": is_peak | is_dip, "stuck": run_hours >= stuck_hours}
    )
    return (
        assign_run_numbers(
            levels, station_time_window("observed_at"), continues=level == prev_level
        )
        .select(
            "station_id",
            "observed_at",
            "water_level_id",
            level,
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def level_gap_interpolation(
    spark: SparkSession, source: str, max_span_hours: int = 6
) -> DataFrame:
    """Return hourly levels per station, linearly interpolated in short gaps and null in others."""
    level = F.col("water_level_m_msl")
    hours_since = F.col("hours_since")
    hours_apart = F.col("hours_apart")
    levels = good_levels(Tables(spark, source)).withColumn(
        "next_level", F.lead(level).over(station_time_window("observed_at"))
    )
    interpolated_level = (
        level + (F.col("next_level") - level) * hours_since / hours_apart
    ).cast(METRES_TYPE)
    is_measured = hours_since == 0
    is_short_gap = hours_apart <= max_span_hours
    return forward_fill_hours(levels, "observed_at").select(
        "station_id",
        F.col("observed_at").alias("report_hour"),
        F.when(is_measured, level)
        .when(is_short_gap, interpolated_level)
        .alias("level_m"),
        first_matching_label(
            {"measured": is_measured, "interpolated": is_short_gap}, "gap"
        ).alias("origin"),
    )


def level_clipped_baseline(
    spark: SparkSession, source: str, deviations: int = 3
) -> DataFrame:
    """Compute each station's baseline level range by sigma clipping until no outliers remain.

    Stations converge after different numbers of iterations, so each is processed within one task.
    That task holds one value in memory per hour of the station's record.
    """
    level_mm = to_fixed_point(F.col("water_level_m_msl"), 3).alias("millimetres")
    clipped_stats = (
        good_levels(Tables(spark, source))
        .select("station_id", level_mm)
        .groupBy("station_id")
        .applyInArrow(
            lambda levels: kernels.sigma_clip_levels(deviations, levels),
            "station_id bigint, passes bigint, kept bigint, removed bigint, "
            "mean double, deviation double, lowest bigint, highest bigint",
        )
    )
    return clipped_stats.select(
        "station_id",
        F.col("passes").cast("int").alias("round_count"),
        F.col("kept").alias("kept_count"),
        F.col("removed").alias("removed_count"),
        (F.col("mean") / 1000).alias("mean_level"),
        (F.col("deviation") / 1000).alias("stddev_level"),
        from_fixed_point(F.col("lowest"), 3).cast(METRES_TYPE).alias("min_level"),
        from_fixed_point(F.col("highest"), 3).cast(METRES_TYPE).alias("max_level"),
    )


def datum_mismatch_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of readings whose vertical datum differs from the station's registered datum."""
    tables = Tables(spark, source)
    levels = get_latest_readings(tables[WATER_LEVEL], WATER_LEVEL)
    runs = _find_datum_runs(levels.dropna(subset="vertical_datum"))
    station_datums = tables[STATION].select(
        "station_id", F.col("vertical_datum").alias("station_datum")
    )
    is_mismatch = F.col("reported_datum") != F.col("station_datum")
    return join_dimension(
        runs, station_datums, condition=is_mismatch, spread_by="first_observed_at"
    )


def _find_datum_runs(levels: DataFrame) -> DataFrame:
    """Find runs of the same datum within each day, then merge them across day boundaries.

    Readings may be as frequent as one per second, so only each day's first and last runs go
    through the station-wide sort.
    """
    datum = F.col("vertical_datum")
    run_start = F.col("first_observed_at")
    run_no = F.col("run_no")
    day_window = Window.partitionBy("station_id", "day")
    ordered_day_window = day_window.orderBy("observed_at")
    levels = levels.withColumn("day", F.col("observed_at").cast("date"))
    daily_runs = (
        assign_run_numbers(
            levels,
            ordered_day_window,
            continues=datum == F.lag(datum).over(ordered_day_window),
        )
        .groupBy("station_id", "day", run_no, datum)
        .agg(
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
            F.count("*").alias("reading_count"),
        )
        .withColumn("opens_day", run_no == 1)
        .withColumn(
            "enclosed",
            F.when((run_no > 1) & (run_no < F.max(run_no).over(day_window)), run_start),
        )
    )
    cross_day_window = Window.partitionBy("station_id", "enclosed").orderBy(run_start)
    continues_run = F.col("opens_day") & (datum == F.lag(datum).over(cross_day_window))
    return (
        assign_run_numbers(daily_runs, cross_day_window, continues_run)
        .groupBy("station_id", "enclosed", run_no)
        .agg(
            F.min(run_start).alias("first_observed_at"),
            F.max("last_observed_at").alias("last_observed_at"),
            F.sum("reading_count").alias("reading_count"),
            F.min(datum).alias("reported_datum"),
        )
        .drop("enclosed", "run_no")
    )
