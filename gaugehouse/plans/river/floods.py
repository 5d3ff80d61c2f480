"""Flood episodes, water situation transitions and freeboard over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.aggregates import time_of_peak
from gaugehouse.functions.clock import epoch_hour
from gaugehouse.functions.scalars import is_true
from gaugehouse.operators.report import current_report
from gaugehouse.operators.rules import join_rules
from gaugehouse.operators.runs import (
    lead_one_hour,
    lag_one_hour,
    assign_run_numbers,
    station_time_window,
)
from gaugehouse.sources.schemas import STATION_RULE, WATER_LEVEL
from gaugehouse.sources.tables import Tables


def over_bank_episodes(
    spark: SparkSession, source: str, lead_hours: int = 24
) -> DataFrame:
    """Return each run of consecutive over-bank hours, with its crest and antecedent rainfall."""
    level = F.col("water_level_m_msl")
    situation = F.col("water_situation")
    lookback_window = station_time_window("hour").rangeBetween(-lead_hours, -1)
    over_bank_hours = (
        current_report(Tables(spark, source))
        .withColumn("hour", epoch_hour("report_hour"))
        .withColumn("rain_before", F.sum("rainfall_1h_mm").over(lookback_window))
        .filter(situation == "OVER_BANK")
    )
    continues_run = lag_one_hour(situation, "report_hour").isNotNull()
    return (
        assign_run_numbers(
            over_bank_hours, station_time_window("report_hour"), continues_run
        )
        .groupBy("station_id", "run_no")
        .agg(
            F.min("report_hour").alias("first_hour"),
            F.max("report_hour").alias("last_hour"),
            F.count("*").cast("int").alias("duration_hours"),
            F.max(level).alias("crest_level"),
            time_of_peak(level, F.col("report_hour")).alias("crest_hour"),
            F.min_by("rain_before", "report_hour")
            .cast("decimal(18,2)")
            .alias("rain_before_mm"),
        )
        .drop("run_no")
    )


def situation_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count the hour-to-hour transitions between water situations in each basin."""
    from_situation_window = Window.partitionBy("basin_code", "from_situation")
    return (
        current_report(Tables(spark, source))
        .withColumn("to_situation", lead_one_hour("water_situation", "report_hour"))
        .filter(F.col("to_situation").isNotNull())
        .groupBy(
            "basin_code",
            F.col("water_situation").alias("from_situation"),
            "to_situation",
        )
        .agg(F.count("*").alias("pair_count"))
        .withColumn(
            "pair_share",
            F.col("pair_count") / F.sum("pair_count").over(from_situation_window),
        )
    )


def rule_as_of_levels(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each level to the latest started rule, adding freeboard and a rule expiry flag.

    Each rule's period ends at the next rule's start, so a level matches at most one rule.
    """
    tables = Tables(spark, source)
    rule_window = station_time_window("effective_from")
    rule_periods = (
        tables[STATION_RULE].distinct().withColumnRenamed("effective_to", "expires_at")
    )
    rule_periods = rule_periods.withColumns(
        {
            "effective_to": F.lead("effective_from").over(rule_window),
            "rule_no": F.row_number().over(rule_window),
        }
    )
    id_columns = ["water_level_id", "station_id", "observed_at"]
    levels = tables[WATER_LEVEL].select(*id_columns, "water_level_m_msl").distinct()
    is_expired = is_true(F.col("expires_at") <= F.col("observed_at"))
    return join_rules(levels, rule_periods, how="left").select(
        *id_columns,
        F.coalesce("rule_no", F.lit(0)).alias("started_rules"),
        "effective_from",
        "rule_version",
        F.when(F.col("rule_no").isNotNull(), is_expired).alias("rule_expired"),
        (F.col("bank_level_m_msl") - F.col("water_level_m_msl")).alias("freeboard_m"),
    )
