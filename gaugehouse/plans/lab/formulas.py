"""Lab table generators. Values are derived from row numbers, so builds are deterministic."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import HOUR, MINUTE, add_steps
from gaugehouse.operators.grids import (
    label_every_nth,
    inject_faults,
    generate_ordinals,
    build_time_grid,
)
from gaugehouse.sources.schemas import (
    AGENCY,
    BASIN,
    PROVINCE,
    QUALITY_FLAG,
    RAINFALL,
    STATION,
    STATION_RULE,
    WATER_LEVEL,
    ReadingSpec,
    TableSpec,
)
from gaugehouse.sources.tables import Tables, conform_to_schema

# Injected faults: every n-th reading gets the flag or datum. The first match takes precedence.
RAIN_FLAG_PERIODS = {"M": 997, "S": 389, "P": 17}
LEVEL_FLAG_PERIODS = {"M": 1301, "S": 503, "P": 19}
FOREIGN_DATUM_PERIODS = {"GAUGE0": 4093}

# Default lookup rows, used when no lookup tables are supplied.
SAMPLE_LOOKUPS = {
    AGENCY: [(f"AG{number:02}", f"หน่วยงานทดลอง {number}") for number in range(1, 5)],
    BASIN: [(f"{number:02}", f"ลุ่มน้ำทดลอง {number}") for number in range(1, 7)],
    PROVINCE: [
        (f"{number:02}", f"จังหวัดทดลอง {number:02}") for number in range(1, 13)
    ],
    QUALITY_FLAG: [
        ("V", "ยืนยันแล้ว", True),
        ("P", "รอยืนยัน", True),
        ("S", "ผิดสังเกต", False),
        ("M", "ขาดส่ง", False),
    ],
}
MAX_LOOKUP_CODES = 10_000


@dataclass(frozen=True)
class LabProfile:
    """Size and time range of a lab warehouse."""

    stations: int = 120
    hours: int = 14 * 24
    start: datetime = datetime(2026, 7, 21)
    rules_from: datetime = datetime(2026, 1, 1)


def build_sample_lookups(spark: SparkSession) -> Tables:
    """Return the four built-in lookup tables."""
    frames = {
        spec: spark.createDataFrame(rows, spec.schema)
        for spec, rows in SAMPLE_LOOKUPS.items()
    }
    return Tables(spark, frames=frames)


def generate_lab_tables(lookups: Tables, profile: LabProfile) -> Tables:
    """Generate a complete lab warehouse using the given lookup tables."""
    stations = generate_lab_stations(lookups, profile)
    return lookups.replacing(
        {
            STATION: conform_to_schema(stations, STATION),
            STATION_RULE: conform_to_schema(stations, STATION_RULE),
            RAINFALL: generate_lab_rainfall(lookups.spark, profile),
            WATER_LEVEL: generate_lab_levels(lookups.spark, profile),
        }
    )


def generate_lab_stations(lookups: Tables, profile: LabProfile) -> DataFrame:
    """Generate stations with round-robin lookup codes and one open-ended rule each."""
    station_id = F.col("station_id")
    riverbed_level = 4 + _station_elevation(station_id)
    columns = {
        "station_code": F.format_string("ST%03d", station_id),
        "station_name_th": F.format_string("สถานีทดลอง %03d", station_id),
        **{
            spec.id_column: _assign_codes_round_robin(lookups, spec)
            for spec in STATION.parents
        },
        "latitude": 6 + _sawtooth(83 * station_id, 1400, "0.01"),
        "longitude": 98 + _sawtooth(47 * station_id, 700, "0.01"),
        "vertical_datum": F.lit(defaults.STANDARD_DATUM),
        "effective_from": F.lit(profile.rules_from.isoformat()),
        "effective_to": F.lit(None),
        "riverbed_level_m_msl": riverbed_level,
        "bank_level_m_msl": riverbed_level + 4,
        "rule_version": F.lit("lab-1"),
    }
    column_types = {
        column.name: column.data_type
        for column in (*STATION.fields, *STATION_RULE.fields)
    }
    return (
        generate_ordinals(lookups.spark, profile.stations)
        .withColumn("station_id", F.col("ordinal") + 1)
        .select(
            station_id,
            *[
                value.cast(column_types[name]).alias(name)
                for name, value in columns.items()
            ],
        )
    )


def generate_lab_rainfall(spark: SparkSession, profile: LabProfile) -> DataFrame:
    """Generate rainfall readings, with rain in 4 of every 29 and a 2-9 minute arrival delay."""
    ordinal = F.col("ordinal")
    rainfall_mm = _sawtooth(7 * F.col("station_no") + ordinal, 180, "0.1")
    rain = _build_reading_grid(
        spark, profile, RAINFALL, delay_minutes=2 + ordinal % 8
    ).withColumn("rainfall_mm", F.when(ordinal % 29 < 4, rainfall_mm).otherwise(0))
    return conform_to_schema(
        inject_faults(rain, RAIN_FLAG_PERIODS, ["rainfall_mm"]), RAINFALL
    )


def generate_lab_levels(spark: SparkSession, profile: LabProfile) -> DataFrame:
    """Generate water levels that follow a 48-hour sawtooth, with a 4-15 minute arrival delay."""
    ordinal = F.col("ordinal")
    station_no = F.col("station_no")
    base_level = F.lit(Decimal("6.5")) + _station_elevation(station_no)
    measures = {
        "water_level_m_msl": base_level + _sawtooth(F.col("slot"), 48, "0.035"),
        "discharge_cms": 20 + _sawtooth(13 * station_no + ordinal, 2500, "0.1"),
    }
    levels = _build_reading_grid(
        spark, profile, WATER_LEVEL, delay_minutes=4 + ordinal % 12
    ).withColumns(
        {
            **measures,
            "vertical_datum": label_every_nth(
                FOREIGN_DATUM_PERIODS, defaults.STANDARD_DATUM
            ),
        }
    )
    return conform_to_schema(
        inject_faults(levels, LEVEL_FLAG_PERIODS, list(measures)), WATER_LEVEL
    )


def _build_reading_grid(
    spark: SparkSession, profile: LabProfile, spec: ReadingSpec, delay_minutes: Column
) -> DataFrame:
    slot_count = profile.hours * (HOUR // spec.cadence)
    return build_time_grid(
        spark, profile.stations, profile.start, spec.cadence, slot_count
    ).withColumns(
        {
            spec.id_column: F.col("ordinal") + 1,
            "station_id": F.col("station_no"),
            "received_at": add_steps("observed_at", delay_minutes, MINUTE),
        }
    )


def _sawtooth(counter: Column, period: int, step: str) -> Column:
    """Return an exact decimal that rises from zero by ``step``, resetting every ``period`` steps."""
    return (counter % period) * F.lit(Decimal(step))


def _station_elevation(station_no: Column) -> Column:
    return _sawtooth(station_no, 20, "0.1")


def _assign_codes_round_robin(lookups: Tables, spec: TableSpec) -> Column:
    """Assign a lookup table's sorted codes round-robin by the row's ``ordinal``."""
    rows = lookups[spec].select(spec.id_column).take(MAX_LOOKUP_CODES + 1)
    if not 0 < len(rows) <= MAX_LOOKUP_CODES:
        raise ValueError(f"{spec.name} must have from 1 to {MAX_LOOKUP_CODES} codes")
    codes = sorted(code for (code,) in rows)
    return F.lit(codes)[(F.col("ordinal") % len(codes)).cast("int")]
