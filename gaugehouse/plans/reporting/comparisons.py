"""Comparisons of two report variants, computed in a single pass over the readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions import situation
from gaugehouse.operators.readings import filter_on_the_hour, join_quality_flags
from gaugehouse.operators.report import (
    join_hourly_rain,
    group_by_station_hour,
    build_rain_aggregates,
    with_station_and_rule,
)
from gaugehouse.operators.rules import resolve_rule_overlaps
from gaugehouse.operators.versions import (
    get_arrival_order,
    has_key,
    is_within_grace_period,
)
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    RAINFALL,
    STATION_RULE,
    WATER_LEVEL,
    ReadingSpec,
)
from gaugehouse.sources.tables import Tables

_VALUE_COLUMNS = {
    RAINFALL: ["rainfall_mm"],
    WATER_LEVEL: ["water_level_m_msl", "vertical_datum"],
}


def quality_policy_impact(
    spark: SparkSession, source: str, barred_code: str = "P"
) -> DataFrame:
    """Show how the report would change if quality code ``barred_code`` were also unusable."""
    tables = Tables(spark, source)
    is_still_usable = F.col("usable_for_report") & (
        F.col("quality_code") != barred_code
    )
    strict_flags = tables[QUALITY_FLAG].withColumn("usable_for_report", is_still_usable)
    return compare_policies(tables, tables[QUALITY_FLAG], strict_flags)


def compare_policies(
    tables: Tables, baseline_flags: DataFrame, strict_flags: DataFrame
) -> DataFrame:
    """Cross-tabulate the report's rows under two quality policies that define the same codes."""
    flags_by_variant = {"given": baseline_flags, "strict": strict_flags}

    def apply_policies(spec: ReadingSpec) -> DataFrame:
        readings = tables[spec]
        for variant, flags in flags_by_variant.items():
            readings = (
                join_quality_flags(readings, flags)
                .withColumn(
                    variant, F.struct("usable_for_report", *_VALUE_COLUMNS[spec])
                )
                .drop("usable_for_report")
            )
        return readings

    return (
        _build_comparison_report(
            apply_policies(RAINFALL),
            apply_policies(WATER_LEVEL),
            tables,
            list(flags_by_variant),
        )
        .groupBy(
            "given_situation", "strict_situation", "given_complete", "strict_complete"
        )
        .agg(
            F.count("*").alias("station_hours"),
            F.sum("given_rain.rainfall_1h_mm").alias("given_rain_mm"),
            F.sum("strict_rain.rainfall_1h_mm").alias("strict_rain_mm"),
        )
    )


def report_as_received(
    spark: SparkSession, source: str, wait_minutes: int = defaults.GRACE_MINUTES
) -> DataFrame:
    """Compare the report as of ``wait_minutes`` after each hour with the final report."""
    tables = Tables(spark, source)

    def get_live_and_final_versions(
        readings: DataFrame, spec: ReadingSpec
    ) -> DataFrame:
        version = F.struct(
            *get_arrival_order(spec), "usable_for_report", *_VALUE_COLUMNS[spec]
        )
        return (
            join_quality_flags(readings.filter(has_key()), tables[QUALITY_FLAG], "left")
            .withColumn(
                "in_time", is_within_grace_period(timedelta(minutes=wait_minutes))
            )
            .groupBy("observed_at", "station_id")
            .agg(
                F.max(F.when(F.col("in_time"), version)).alias("live"),
                F.max(version).alias("final"),
            )
        )

    rain = get_live_and_final_versions(tables[RAINFALL], RAINFALL)
    levels = get_live_and_final_versions(
        filter_on_the_hour(tables[WATER_LEVEL]), WATER_LEVEL
    )
    resolved_tables = tables.replacing(
        {STATION_RULE: resolve_rule_overlaps(tables[STATION_RULE])}
    )
    return (
        _build_comparison_report(rain, levels, resolved_tables, ["live", "final"])
        .groupBy(
            F.col("report_hour").cast("date").alias("report_date"),
            "live_situation",
            "final_situation",
        )
        .agg(
            F.count("*").alias("station_hours"),
            F.count_if("live_complete").alias("live_complete"),
            F.count_if("final_complete").alias("final_complete"),
        )
    )


def _build_comparison_report(
    rain: DataFrame, levels: DataFrame, tables: Tables, variants: Sequence[str]
) -> DataFrame:
    """Build the report from readings that have one struct column of values per variant.

    A null ``usable_for_report`` means the reading is absent from that variant. The result has the
    columns ``<variant>_rain``, ``<variant>_situation`` and ``<variant>_complete``.
    """
    usable_by_variant = {
        variant: F.col(variant).usable_for_report for variant in variants
    }
    rain_aggregates = [
        F.struct(*build_rain_aggregates(F.col(variant).rainfall_mm, is_usable)).alias(
            f"{variant}_rain"
        )
        for variant, is_usable in usable_by_variant.items()
    ]
    hourly_rain = group_by_station_hour(rain).agg(*rain_aggregates)
    reported_levels = levels.filter(F.coalesce(*usable_by_variant.values()).isNotNull())
    report = with_station_and_rule(
        join_hourly_rain(reported_levels, hourly_rain), tables
    )
    for variant in variants:
        report = report.withColumns(_build_status_columns(variant))
    return report


def _build_status_columns(variant: str) -> dict[str, Column]:
    reading = F.col(variant)
    rain = F.col(f"{variant}_rain")
    bank_level = F.col("bank_level_m_msl")
    level = reading.water_level_m_msl
    is_usable = reading.usable_for_report
    datum_mismatch = situation.is_datum_mismatch(
        reading.vertical_datum, F.col("station_datum")
    )
    channel_fill = situation.channel_fill(
        level, F.col("riverbed_level_m_msl"), bank_level
    )
    label = situation.classify_situation(
        is_usable,
        datum_mismatch,
        situation.classify_level_band(level, bank_level, channel_fill),
    )
    rain_complete = situation.is_rain_complete(rain.reading_count, rain.usable_count)
    return {
        f"{variant}_situation": F.when(is_usable.isNull(), "ABSENT").otherwise(label),
        f"{variant}_complete": situation.is_complete(
            rain_complete, is_usable, datum_mismatch
        ),
    }
