"""Daily summaries of the situation report, per station and per region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.aggregates import time_of_peak
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.report import current_report, build_situation_report
from gaugehouse.sources.tables import Tables

GROUPING_SETS = {
    "basin_province": ("basin_name_th", "province_name_th"),
    "basin": ("basin_name_th",),
    "province": ("province_name_th",),
    "agency": ("agency_name_th",),
    "network": (),
}
REGION_COLUMNS = ("basin_name_th", "province_name_th", "agency_name_th")
SECONDS_PER_HOUR = 3600


def daily_station_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize rain, level range, peak hour, outflow and over-bank hours per station and day.

    Corrections are applied, and measurements are aggregated over complete hours only.
    """
    level = _value_if_complete("water_level_m_msl")
    outflow = F.sum(_value_if_complete("discharge_cms")) * SECONDS_PER_HOUR
    return (
        current_report(Tables(spark, source))
        .groupBy("station_id", _report_date())
        .agg(
            F.count("*").cast("int").alias("station_hours"),
            F.count_if("is_complete").cast("int").alias("complete_hours"),
            F.sum(_value_if_complete("rainfall_1h_mm"))
            .cast("decimal(18,2)")
            .alias("rainfall_mm"),
            F.min(level).alias("min_level"),
            F.max(level).alias("max_level"),
            time_of_peak(level, F.col("report_hour")).alias("peak_hour"),
            outflow.cast("decimal(18,2)").alias("outflow_m3"),
            F.count_if(_is_over_bank()).cast("int").alias("over_bank_hours"),
        )
    )


def regional_situation_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily totals by basin and province, basin, province, agency and the whole network.

    The report is pre-aggregated to station-days so the five grouping sets expand fewer rows.
    """
    station_days = (
        build_situation_report(Tables(spark, source))
        .groupBy(_report_date(), *REGION_COLUMNS, "station_code")
        .agg(
            F.count("*").alias("station_hours"),
            F.count_if("is_complete").alias("complete_hours"),
            F.bool_or(_is_over_bank()).alias("flooded"),
            F.max(_value_if_complete("rainfall_1h_mm")).alias("peak_rain"),
        )
    )
    grouping_sets = [("report_date", *columns) for columns in GROUPING_SETS.values()]
    breakdown = first_matching_label(
        {label: _is_grouped_by(columns) for label, columns in GROUPING_SETS.items()}
    )
    flooded_station = F.when(F.col("flooded"), F.col("station_code"))
    totals = station_days.groupingSets(
        grouping_sets, "report_date", *REGION_COLUMNS
    ).agg(
        breakdown.alias("breakdown"),
        F.sum("station_hours").alias("station_hours"),
        F.count_distinct("station_code").alias("station_count"),
        F.sum("complete_hours").alias("complete_hours"),
        F.count_distinct(flooded_station).alias("over_bank_stations"),
        F.max("peak_rain").alias("max_rainfall_1h_mm"),
    )
    return totals.select("breakdown", *totals.drop("breakdown").columns)


def _is_grouped_by(columns: tuple[str, ...]) -> Column:
    rollup_flags = F.array(*[F.grouping(name) == 1 for name in REGION_COLUMNS])
    return rollup_flags == F.lit([name not in columns for name in REGION_COLUMNS])


def _report_date() -> Column:
    return F.col("report_hour").cast("date").alias("report_date")


def _value_if_complete(column: str) -> Column:
    return F.when(F.col("is_complete"), F.col(column))


def _is_over_bank() -> Column:
    return F.col("is_complete") & (F.col("water_situation") == "OVER_BANK")
