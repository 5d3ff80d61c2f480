"""Delivery metrics for readings: availability, outages and arrival latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import (
    EPOCH,
    add_steps,
    count_slots,
    is_within,
    seconds_between,
    steps_between,
)
from gaugehouse.operators.frames import union_with_label
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.quantiles import (
    contains_percentile,
    build_cumulative_histogram,
)
from gaugehouse.operators.readings import get_stations_in_lookup, join_quality_flags
from gaugehouse.operators.slots import find_slot_gaps, build_slot_masks
from gaugehouse.operators.versions import has_key
from gaugehouse.sources.schemas import (
    AGENCY,
    QUALITY_FLAG,
    READING_KEY,
    READINGS,
    STATION,
    ReadingSpec,
)
from gaugehouse.sources.tables import Tables

DELAY_PERCENTS = (50, 95, 99)


def station_availability(
    spark: SparkSession,
    source: str,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Compute each station's percentage of time slots in the period that have a usable value."""
    tables = Tables(spark, source)
    availability = tables[STATION]
    slot_columns = []
    percent_columns = []
    for spec in READINGS:
        availability = availability.join(
            _count_filled_slots(tables, spec, start, end), "station_id", "left"
        )
        filled_slots = F.coalesce(spec.kind, F.lit(0))
        percent = (
            filled_slots.cast("decimal(18,6)")
            * 100
            / count_slots(start, end, spec.cadence)
        )
        slot_columns.append(filled_slots.cast("int").alias(f"{spec.kind}_slots"))
        percent_columns.append(
            percent.cast("decimal(5,2)").alias(f"{spec.kind}_percent")
        )
    last_received_at = F.greatest(*[f"{spec.kind}_heard" for spec in READINGS]).alias(
        "last_received_at"
    )
    return availability.select(
        "station_id", "agency_code", *slot_columns, *percent_columns, last_received_at
    )


def reporting_outages(spark: SparkSession, source: str) -> DataFrame:
    """List each run of consecutive missing time slots between two of a station's readings."""
    tables = Tables(spark, source)

    def find_outages(spec: ReadingSpec) -> DataFrame:
        slot = steps_between(EPOCH, "observed_at", spec.cadence)
        gap_start_slot = F.col("first_absent")
        gap_end_slot = F.col("next_present")
        return find_slot_gaps(
            build_slot_masks(tables[spec].filter(has_key()), slot)
        ).select(
            "station_id",
            add_steps(EPOCH, gap_start_slot, spec.cadence).alias("gap_start"),
            add_steps(EPOCH, gap_end_slot, spec.cadence).alias("gap_end"),
            (gap_end_slot - gap_start_slot).alias("missing_slots"),
        )

    return union_with_label({spec.name: find_outages(spec) for spec in READINGS})


def arrival_delay_profile(
    spark: SparkSession, source: str, late_seconds: int = 1200
) -> DataFrame:
    """Compute exact delay percentiles and late and early arrival counts per agency and day."""
    tables = Tables(spark, source)
    delay = F.col("delay")

    def compute_delays(spec: ReadingSpec) -> DataFrame:
        arrivals = (
            tables[spec]
            .select(spec.id_column, *READING_KEY, "received_at")
            .dropna()
            .distinct()
        )
        return join_dimension(arrivals, get_stations_in_lookup(tables, AGENCY)).select(
            "agency_code",
            F.col("observed_at").cast("date").alias("observed_date"),
            seconds_between("observed_at", "received_at").alias("delay"),
        )

    group_columns = ["table_name", "agency_code", "observed_date"]
    readings = union_with_label({spec.name: compute_delays(spec) for spec in READINGS})
    percentiles = [
        F.max(F.when(contains_percentile(percent), delay)).alias(f"p{percent}_seconds")
        for percent in DELAY_PERCENTS
    ]
    frequency = F.col("frequency")
    return (
        build_cumulative_histogram(readings, group_columns, "delay")
        .groupBy(group_columns)
        .agg(
            F.sum(frequency).alias("reading_count"),
            *percentiles,
            F.max(delay).alias("max_seconds"),
            F.sum(F.when(delay > late_seconds, frequency).otherwise(0)).alias(
                "late_count"
            ),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("early_count"),
        )
    )


def _count_filled_slots(
    tables: Tables, spec: ReadingSpec, start: datetime, end: datetime
) -> DataFrame:
    is_usable_in_period = (
        F.col("usable_for_report")
        & F.col(spec.measure).isNotNull()
        & is_within("observed_at", start, end)
    )
    slot = F.when(
        is_usable_in_period, steps_between(start, "observed_at", spec.cadence)
    )
    readings = join_quality_flags(tables[spec], tables[QUALITY_FLAG], "left")
    return (
        build_slot_masks(readings, slot, F.max("received_at").alias("heard"))
        .groupBy("station_id")
        .agg(
            F.sum(F.bit_count("mask")).alias(spec.kind),
            F.max("heard").alias(f"{spec.kind}_heard"),
        )
    )
