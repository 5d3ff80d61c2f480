"""The hourly situation report: water levels joined to hourly rain and classified by threshold.

Water levels are the driving table. Rain without a level produces no row, nor does a level with no
matching station, lookup, flag or rule. Two caveats: a usable level with a null value is classified
as ``CRITICAL_LOW``, and values are not masked on ``NO_DATA`` and ``DATUM_MISMATCH`` rows.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugehouse.functions import situation
from gaugehouse.operators.joins import (
    broadcast_if_small,
    join_aggregates,
    hint_shuffle_join,
)
from gaugehouse.operators.readings import (
    HOUR_STATION_KEY,
    get_latest_readings_by_hour,
    build_hour_prefilter,
    filter_on_the_hour,
    join_quality_flags,
    with_report_hour,
)
from gaugehouse.operators.rules import RuleMatch, resolve_rule_overlaps, join_rules
from gaugehouse.operators.versions import has_key
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    RAINFALL,
    STATION,
    STATION_RULE,
    WATER_LEVEL,
)
from gaugehouse.sources.tables import Tables

REPORT_VIEW = "vw_hourly_situation"
STATION_HOUR_KEY = ("station_id", "report_hour")

_STATION_COLUMNS = (
    "station_code",
    "station_name_th",
    "basin_name_th",
    "province_name_th",
    "agency_name_th",
)
_RIVER_COLUMNS = (
    "water_level_m_msl",
    "discharge_cms",
    "channel_capacity_percent",
    "water_situation",
)
REPORT_COLUMNS = (
    "report_hour",
    *_STATION_COLUMNS,
    "rainfall_1h_mm",
    *_RIVER_COLUMNS,
    "is_complete",
)
AUDIT_COLUMNS = (
    "report_hour",
    *_STATION_COLUMNS,
    "rainfall_1h_mm",
    "reading_count",
    "usable_count",
    *_RIVER_COLUMNS,
    "rule_version",
    "is_complete",
)


def build_situation_report(tables: Tables, match: RuleMatch = "interval") -> DataFrame:
    """Return the twelve certified report columns, without deduplicating the readings."""
    return build_wide_report(tables, match).select(*REPORT_COLUMNS)


def build_audit_report(tables: Tables) -> DataFrame:
    """Return the report with each row's reading counts and rule version."""
    downcast_rainfall = F.col("rainfall_1h_mm").try_cast("decimal(10,2)")
    return (
        build_wide_report(tables)
        .withColumn("rainfall_1h_mm", downcast_rainfall)
        .select(*AUDIT_COLUMNS)
    )


def current_report(
    tables: Tables,
    rule_periods: DataFrame | None = None,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`build_wide_report` with exactly one row per station and hour.

    Only the latest version of each reading is used, levels not on the hour are dropped, and the
    latest-starting rule applies where rules overlap. Pass ``rule_periods`` to reuse the output of
    :func:`resolve_rule_overlaps`. If ``hours`` is given, only those station-hours are built.
    """
    readings = {
        RAINFALL: tables[RAINFALL],
        WATER_LEVEL: filter_on_the_hour(tables[WATER_LEVEL]),
    }
    if hours is not None:
        prefilter = build_hour_prefilter(hours)
        readings = {spec: prefilter(df) for spec, df in readings.items()}
    rain, levels = (
        get_latest_readings_by_hour(df, spec, hours) for spec, df in readings.items()
    )
    flags = tables[QUALITY_FLAG]
    # Both sides are unique on station-hour and co-partitioned by it, so this join needs no shuffle.
    levels_with_rain = join_quality_flags(levels.drop("observed_at"), flags).join(
        hint_shuffle_join(roll_up_hourly_rain(rain, flags)),
        list(HOUR_STATION_KEY),
        "left",
    )
    rule_periods = (
        resolve_rule_overlaps(tables[STATION_RULE])
        if rule_periods is None
        else rule_periods
    )
    return _with_situation_columns(
        with_station_and_rule(
            levels_with_rain, tables.replacing({STATION_RULE: rule_periods})
        )
    )


def build_wide_report(
    tables: Tables, match: RuleMatch = "interval", traffic: DataFrame | None = None
) -> DataFrame:
    """Return the report with all level, rain, station and rule columns."""
    levels = join_quality_flags(tables[WATER_LEVEL], tables[QUALITY_FLAG])
    rain = roll_up_hourly_rain(tables[RAINFALL], tables[QUALITY_FLAG])
    return _with_situation_columns(
        with_station_and_rule(join_hourly_rain(levels, rain), tables, match, traffic)
    )


def _with_situation_columns(df: DataFrame) -> DataFrame:
    level = F.col("water_level_m_msl")
    bank_level = F.col("bank_level_m_msl")
    is_usable = F.col("usable_for_report")
    channel_fill = F.col("channel_fill")
    datum_mismatch = situation.is_datum_mismatch(
        F.col("vertical_datum"), F.col("station_datum")
    )
    rain_complete = situation.is_rain_complete(
        F.col("reading_count"), F.col("usable_count")
    )
    level_band = situation.classify_level_band(level, bank_level, channel_fill)
    return df.withColumn(
        "channel_fill",
        situation.channel_fill(level, F.col("riverbed_level_m_msl"), bank_level),
    ).withColumns(
        {
            "channel_capacity_percent": situation.capacity_percent(channel_fill),
            "water_situation": situation.classify_situation(
                is_usable, datum_mismatch, level_band
            ),
            "is_complete": situation.is_complete(
                rain_complete, is_usable, datum_mismatch
            ),
        }
    )


def roll_up_hourly_rain(rain: DataFrame, flags: DataFrame) -> DataFrame:
    """Aggregate the rain readings with a known quality flag to one row per station-hour."""
    grouped = group_by_station_hour(join_quality_flags(rain.filter(has_key()), flags))
    return grouped.agg(
        *build_rain_aggregates(F.col("rainfall_mm"), F.col("usable_for_report"))
    )


def group_by_station_hour(readings: DataFrame) -> GroupedData:
    """Group readings by station and report hour."""
    return with_report_hour(readings).groupBy(*HOUR_STATION_KEY)


def build_rain_aggregates(rainfall: Column, is_usable: Column) -> list[Column]:
    """Return aggregates for the usable rainfall sum (null if none) and the total/usable counts."""
    usable_rainfall = situation.null_if_unusable(rainfall, is_usable)
    return [
        F.sum(usable_rainfall).cast("decimal(38,2)").alias("rainfall_1h_mm"),
        F.count(is_usable).alias("reading_count"),
        F.count(usable_rainfall).alias("usable_count"),
    ]


def join_hourly_rain(levels: DataFrame, hourly_rain: DataFrame) -> DataFrame:
    """Left join each level to the rain for the hour starting at its observation time.

    Rain must be aggregated first: joining raw readings would fan each level out to four rows.
    """
    levels = levels.filter(has_key()).withColumnRenamed("observed_at", "report_hour")
    return join_aggregates(levels, hourly_rain, HOUR_STATION_KEY, "left")


def with_station_and_rule(
    df: DataFrame,
    tables: Tables,
    match: RuleMatch = "interval",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Enrich station-hours with station attributes and each matching rule.

    Stations and rules are added in one join. The long lookup names are joined afterwards, so they
    are neither duplicated per rule nor shuffled. If the dimension is too large to broadcast, only
    stations that are hot keys in ``traffic`` (the water levels by default) are salted.
    """
    traffic = tables[WATER_LEVEL] if traffic is None else traffic
    stations = tables[STATION].withColumnRenamed("vertical_datum", "station_datum")
    station_rules = tables[STATION_RULE].join(stations, "station_id")
    joined = join_rules(df, station_rules, match, time="report_hour", traffic=traffic)
    return _with_lookups(joined, tables)


def build_station_directory(tables: Tables) -> DataFrame:
    """Denormalize stations with their basin, province and agency, dropping unmatched stations."""
    return _with_lookups(tables[STATION], tables)


def with_provenance(df: DataFrame, label: str, time: str = "report_hour") -> DataFrame:
    """Add the data origin label and the time range covered by ``df`` to every row.

    Computing the range takes an extra pass over ``df``, so materialize it first if it is expensive.
    """
    return df.withColumns(
        {
            "data_label": F.lit(label),
            "period_start": df.select(F.min(time)).scalar(),
            "period_end": df.select(F.max(time)).scalar(),
        }
    )


def _with_lookups(df: DataFrame, tables: Tables) -> DataFrame:
    for lookup in STATION.parents:
        df = df.join(broadcast_if_small(tables[lookup]), lookup.id_column)
    return df
