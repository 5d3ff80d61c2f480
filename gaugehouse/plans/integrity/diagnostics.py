"""Diagnostics for row count differences between the report and the water level table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, floor_time
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.constraints import is_orphan, with_reason
from gaugehouse.operators.frames import merge_metrics, unpivot
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.readings import join_quality_flags
from gaugehouse.operators.report import build_situation_report
from gaugehouse.operators.rules import filter_valid_rules, join_rules
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    RAINFALL,
    STATION,
    STATION_RULE,
    WATER_LEVEL,
)
from gaugehouse.sources.tables import Tables


def rule_period_faults(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps and overlaps in each station's rule periods.

    Gaps drop report rows and overlaps duplicate them. A running sum over the period boundaries
    gives the number of active rules at any time.
    """
    rules = filter_valid_rules(Tables(spark, source)[STATION_RULE])
    boundaries = F.array(
        F.struct(F.col("effective_from").alias("from_time"), F.lit(1).alias("change")),
        F.struct(F.col("effective_to").alias("from_time"), F.lit(-1).alias("change")),
    )
    station_window = Window.partitionBy("station_id").orderBy("from_time")
    active_rules = F.col("in_force")
    fault = F.col("fault")
    return (
        rules.select("station_id", F.inline(boundaries))
        .dropna()
        .groupBy("station_id", "from_time")
        .agg(F.sum("change").alias("change"))
        .withColumn("in_force", F.sum("change").over(station_window))
        .withColumn("to_time", F.lead("from_time").over(station_window))
        .withColumn(
            "fault",
            first_matching_label(
                {"gap": active_rules == 0, "overlap": active_rules > 1}
            ),
        )
        .withColumn("is_new", ~fault.eqNullSafe(F.lag(fault).over(station_window)))
        .withColumn("stretch", F.count_if("is_new").over(station_window))
        .filter(fault.isNotNull())
        .groupBy("station_id", "stretch", "fault")
        .agg(
            F.min("from_time").alias("from_time"),
            F.max_by("to_time", "from_time").alias("to_time"),
            F.max(active_rules).cast("int").alias("max_rules"),
        )
        .select("station_id", "from_time", "to_time", "fault", "max_rules")
    )


def report_lost_levels(spark: SparkSession, source: str) -> DataFrame:
    """List the water levels dropped from the report, each with the first check it fails."""
    tables = Tables(spark, source)
    missing_lookup_conditions = {
        f"no_{lookup.name}": F.col(lookup.id_column).isNull() | is_orphan(lookup)
        for lookup in STATION.parents
    }
    stations = with_reason(
        tables[STATION], STATION, tables, missing_lookup_conditions
    ).select(
        "station_id",
        F.lit(True).alias("registered"),
        F.col("reason").alias("station_fault"),
    )
    periods = (
        tables[STATION_RULE]
        .select("station_id", "effective_from", "effective_to")
        .distinct()
    )
    levels = join_quality_flags(tables[WATER_LEVEL], tables[QUALITY_FLAG], "left")
    levels = join_rules(
        join_dimension(levels, stations, how="left"), periods, how="left"
    )
    drop_conditions = {
        "no_station": F.col("registered").isNull(),
        "no_quality_flag": F.col("usable_for_report").isNull(),
        "no_time": F.col("observed_at").isNull(),
        "no_rule": F.col("effective_from").isNull(),
    }
    reason = F.coalesce("station_fault", first_matching_label(drop_conditions)).alias(
        "reason"
    )
    return (
        levels.select("water_level_id", "station_id", "observed_at", reason)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def join_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Compute the row count and fan-out of each method of joining rainfall to water levels.

    Fails if a count overflows ``bigint``; use ``wide_join_fanout`` for larger counts.
    """
    row_count = F.col("row_count").try_cast("bigint")
    overflow_error = F.raise_error(
        "a join has more rows than a bigint holds: use wide_join_fanout"
    )
    return wide_join_fanout(spark, source).withColumn(
        "row_count", F.coalesce(row_count, overflow_error)
    )


def wide_join_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fan-out of each rainfall-to-level join, with exact ``decimal(38,0)`` row counts.

    Join cardinality is derived without running the row-level join, by multiplying the two sides'
    row counts for each join key and summing the products.
    """
    tables = Tables(spark, source)
    rain = tables[RAINFALL]
    levels = tables[WATER_LEVEL]
    rain_hours = rain.withColumn("observed_at", floor_time("observed_at", HOUR))
    hourly_counts = _count_rows_per_key(
        levels, rain_hours, ["station_id", "observed_at"]
    )
    station_counts = _count_rows_per_key(levels, rain, ["station_id"])
    join_size = F.sum(
        F.col("levels").cast("decimal(18,0)") * F.col("rain").cast("decimal(18,0)")
    )
    metrics = merge_metrics(
        [
            levels.agg(F.count("*").alias("level_rows")),
            build_situation_report(tables).agg(F.count("*").alias("report")),
            hourly_counts.agg(
                F.sum("levels").alias("hourly_rain"), join_size.alias("raw_rain")
            ),
            station_counts.agg(join_size.alias("station_only")),
        ]
    )
    metrics_by_method = {}
    for method in ("report", "hourly_rain", "raw_rain", "station_only"):
        row_count = F.coalesce(method, F.lit(0))
        fanout = F.try_divide(row_count.cast("double"), "level_rows")
        metrics_by_method[method] = {
            "row_count": row_count.cast("decimal(38,0)"),
            "fanout": fanout,
        }
    return unpivot(metrics, "join_method", metrics_by_method)


def _count_rows_per_key(
    levels: DataFrame, rain: DataFrame, key: list[str]
) -> DataFrame:
    level_counts = levels.groupBy(key).agg(F.count("*").alias("levels"))
    return level_counts.join(rain.groupBy(key).agg(F.count("*").alias("rain")), key)
