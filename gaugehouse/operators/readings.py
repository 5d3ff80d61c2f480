"""Deduplicate and filter raw readings into the clean series used by downstream analyses.

A reading is *valid* when it is the latest version for its station and time, its quality flag is
usable and its value passes validation. Valid levels fall exactly on the hour, so a station has at
most 24 a day: the size of a per-station window depends on the time range, not on input volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, floor_time, epoch_hour
from gaugehouse.functions.situation import RAIN_READINGS_PER_HOUR
from gaugehouse.operators.frames import spread, union_by_name
from gaugehouse.operators.joins import (
    broadcast_if_small,
    join_dimension,
    join_aggregates,
    hint_shuffle_join,
)
from gaugehouse.operators.versions import (
    get_arrival_order,
    get_latest_readings,
    has_key,
    last_per_key,
    deduplicate_hot_keys,
)
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    RAINFALL,
    STATION,
    WATER_LEVEL,
    TableSpec,
)
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize

# Min and max reading count for a daily rain total to be complete (a day has 96 quarter hours).
READINGS_PER_FULL_DAY = (80, 96)
# Time comes first to match the partitioning of the latest levels, avoiding a shuffle on join.
HOUR_STATION_KEY = ("report_hour", "station_id")
_PREFILTER_STATION_BUCKETS = 2**18
_MAX_PREFILTER_WORDS = 2_000_000


def join_quality_flags(
    readings: DataFrame, flags: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``usable_for_report`` from the quality flag lookup. An inner join drops unknown flags."""
    flag_lookup = broadcast_if_small(flags.select("quality_code", "usable_for_report"))
    return readings.join(flag_lookup, "quality_code", how)


def filter_usable(readings: DataFrame, flags: DataFrame) -> DataFrame:
    """Keep the readings whose quality flag is marked as usable."""
    return (
        join_quality_flags(readings, flags)
        .filter("usable_for_report")
        .drop("usable_for_report")
    )


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Keep the readings observed exactly on the hour."""
    with_hour = readings.withColumn("_hour", floor_time("observed_at", HOUR))
    return with_hour.filter("observed_at = _hour").drop("_hour")


def get_latest_hourly_levels(levels: DataFrame) -> DataFrame:
    """Return the latest version of each water level observed on the hour."""
    return get_latest_readings(filter_on_the_hour(levels), WATER_LEVEL)


def with_report_hour(readings: DataFrame) -> DataFrame:
    """Add ``report_hour`` if missing. An existing column is reused to preserve partitioning."""
    if "report_hour" in readings.columns:
        return readings
    return readings.withColumn("report_hour", floor_time("observed_at", HOUR))


def get_latest_readings_by_hour(
    readings: DataFrame, spec: TableSpec, hours: DataFrame | None = None
) -> DataFrame:
    """Return the latest readings with ``report_hour``, optionally restricted to ``hours``.

    Rows are shuffled once, by station-hour, and downstream aggregations and joins reuse that
    partitioning. Hot (station, time) keys are deduplicated before the shuffle.
    """
    df = with_report_hour(deduplicate_hot_keys(readings, spec))
    if hours is None:
        df = df.repartition(*HOUR_STATION_KEY)
    else:
        df = df.join(hint_shuffle_join(hours), list(HOUR_STATION_KEY), "left_semi")
    return last_per_key(
        df, ["observed_at", "station_id", "report_hour"], get_arrival_order(spec)
    )


def good_levels(tables: Tables) -> DataFrame:
    """Return the latest hourly levels that are usable, non-null and in their station's datum."""
    usable_levels = filter_usable(
        get_latest_hourly_levels(tables[WATER_LEVEL]), tables[QUALITY_FLAG]
    )
    return filter_matching_datum(usable_levels, tables[STATION]).select(
        "station_id",
        "observed_at",
        "water_level_id",
        "water_level_m_msl",
        "discharge_cms",
    )


def filter_matching_datum(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the non-null levels whose station is registered and has the same vertical datum."""
    station_datums = stations.select(
        "station_id", F.col("vertical_datum").alias("station_datum")
    )
    return join_dimension(
        levels.filter(F.col("water_level_m_msl").isNotNull()),
        station_datums,
        how="left_semi",
        condition=F.col("vertical_datum") == F.col("station_datum"),
        spread_by=WATER_LEVEL.id_column,
    )


def get_valid_rain(tables: Tables) -> DataFrame:
    """Return the latest rain readings that are usable and non-negative."""
    valid_rain = _filter_valid_rain(
        get_latest_readings(tables[RAINFALL], RAINFALL), tables
    )
    return valid_rain.select("station_id", "observed_at", "rainfall_mm")


def aggregate_valid_rain_by_hour(tables: Tables) -> DataFrame:
    """Apply :func:`aggregate_rain_by_hour` to the valid rain readings, using a single shuffle."""
    return aggregate_rain_by_hour(
        _filter_valid_rain(
            get_latest_readings_by_hour(tables[RAINFALL], RAINFALL), tables
        )
    )


def aggregate_rain_by_hour(rain: DataFrame) -> DataFrame:
    """Compute the rainfall total and reading count per station-hour from valid rain readings."""
    return (
        with_report_hour(rain)
        .groupBy("station_id", "report_hour")
        .agg(
            F.sum("rainfall_mm").alias("rainfall_1h_mm"),
            F.count("*").alias("reading_count"),
        )
    )


def full_rain_hours(rain: DataFrame) -> DataFrame:
    """Sum valid rain per station-hour, keeping only hours with exactly four readings."""
    hourly_rain = aggregate_rain_by_hour(rain)
    return hourly_rain.filter(F.col("reading_count") == RAIN_READINGS_PER_HOUR).drop(
        "reading_count"
    )


def full_rain_days(rain: DataFrame) -> DataFrame:
    """Sum valid rain per station-day, keeping days with a count in ``READINGS_PER_FULL_DAY``."""
    return (
        rain.groupBy("station_id", F.col("observed_at").cast("date").alias("rain_date"))
        .agg(
            F.sum("rainfall_mm").alias("rainfall_mm"),
            F.count("*").alias("reading_count"),
        )
        .filter(F.col("reading_count").between(*READINGS_PER_FULL_DAY))
        .drop("reading_count")
    )


def combine_levels_and_rain(levels: DataFrame, hourly_rain: DataFrame) -> DataFrame:
    """Return one row per station-hour found in either input, with its ``level`` and ``rain``.

    ``rain`` is the total for the hour starting at ``report_hour``. The result is partitioned by
    station, so per-station windows need no further shuffle.
    """
    return (
        union_by_name(
            [levels.withColumnRenamed("observed_at", "report_hour"), hourly_rain]
        )
        .transform(spread, "station_id")
        .groupBy("station_id", "report_hour")
        .agg(
            F.max("water_level_m_msl").alias("level"),
            F.max("rainfall_1h_mm").cast("double").alias("rain"),
        )
    )


def get_stations_in_lookup(
    tables: Tables, lookup: TableSpec, *columns: str
) -> DataFrame:
    """Return the stations with a match in ``lookup``, with the join key and extra ``columns``."""
    matched_stations = tables[STATION].join(
        broadcast_if_small(tables[lookup]), lookup.id_column, "left_semi"
    )
    return matched_stations.select("station_id", lookup.id_column, *columns)


def touched_hours(readings: DataFrame) -> DataFrame:
    """Return the distinct station-hours that contain a reading."""
    report_hour = floor_time("observed_at", HOUR).alias("report_hour")
    return readings.filter(has_key()).select("station_id", report_hour).distinct()


def build_hour_prefilter(
    target_hours: DataFrame, time: str = "report_hour"
) -> Callable[..., DataFrame]:
    """Build a bitmap prefilter that drops most readings outside ``target_hours`` before a join.

    It broadcasts one 64-bit word per station hash bucket and 64-hour range, with one bit per hour.
    Hash collisions can cause false positives, so an exact join is still needed. If the bitmap
    exceeds ``_MAX_PREFILTER_WORDS``, every reading passes. With ``rest=True``, the filter returns
    the readings that do not pass.
    """

    def word_index(column: str) -> Column:
        station_bucket = F.pmod(
            F.xxhash64("station_id"), F.lit(_PREFILTER_STATION_BUCKETS)
        )
        return (
            F.shiftright(epoch_hour(column), 6) * _PREFILTER_STATION_BUCKETS
            + station_bucket
        )

    def bit_mask(column: str) -> Column:
        bit_position = epoch_hour(column).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    bitmap = target_hours.groupBy(word_index(time).alias("_word")).agg(
        F.bit_or(bit_mask(time)).alias("_bits")
    )
    bitmap = materialize(bitmap, "sieve")
    can_broadcast = bitmap.count() <= _MAX_PREFILTER_WORDS

    def apply_prefilter(
        readings: DataFrame, column: str = "observed_at", rest: bool = False
    ) -> DataFrame:
        if not can_broadcast:
            return readings.limit(0) if rest else readings
        is_bit_set = (word_index(column) == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask(column)) != 0
        )
        return readings.join(
            F.broadcast(bitmap), is_bit_set, "left_anti" if rest else "left_semi"
        )

    return apply_prefilter


def filter_to_station_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Keep the readings that fall in the given station-hours."""
    with_hour = readings.withColumn("report_hour", floor_time("observed_at", HOUR))
    return join_aggregates(with_hour, hours, hours.columns, "left_semi").select(
        readings.columns
    )


def _filter_valid_rain(latest_rain: DataFrame, tables: Tables) -> DataFrame:
    return filter_usable(latest_rain, tables[QUALITY_FLAG]).filter("rainfall_mm >= 0")
