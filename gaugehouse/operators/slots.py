"""Encode the time slots in which each station reported as bitmasks.

Each row packs 60 slots and partial aggregation removes duplicates, which keeps the shuffle small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.runs import station_time_window

SLOTS_PER_MASK = 60


def build_slot_masks(
    readings: DataFrame, slot: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate readings into bitmasks, where bit ``i`` of ``mask`` is slot ``first_slot + i``."""
    bit_position = F.pmod("slot", F.lit(SLOTS_PER_MASK))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position.cast("int")
    )
    return (
        readings.withColumn("slot", slot)
        .groupBy("station_id", (F.col("slot") - bit_position).alias("first_slot"))
        .agg(F.bit_or(bit_mask).alias("mask"), *aggregates)
    )


def find_slot_gaps(masks: DataFrame) -> DataFrame:
    """Return each gap between two filled slots as the range ``[first_absent, next_present)``."""
    first_slot = F.col("first_slot")
    mask = F.col("mask")
    bit_position = F.col("bit")
    lower_bits = mask % F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position
    )
    previous_mask_end = F.lag(first_slot + _bit_length(mask)).over(
        station_time_window(first_slot)
    )
    first_absent = F.when(lower_bits > 0, first_slot + _bit_length(lower_bits))
    run_starts = mask.bitwiseAND(F.bitwise_not(mask * 2))
    return (
        masks.withColumn("after_earlier_mask", previous_mask_end)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_MASK - 1))))
        .filter(F.getbit(run_starts, bit_position) == 1)
        .select(
            "station_id",
            F.coalesce(first_absent, "after_earlier_mask").alias("first_absent"),
            (first_slot + bit_position).alias("next_present"),
        )
        .filter("first_absent < next_present")
    )


def _bit_length(mask: Column) -> Column:
    return F.length(F.bin(mask))
