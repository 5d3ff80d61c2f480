"""The declared columns, keys and constraints of every table.

Parquet enforces none of this. The loaders and the integrity checks are driven by these
declarations, so a constraint added here is picked up by both.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from enum import Enum, auto

from gaugehouse.functions.clock import HOUR, QUARTER_HOUR

TIMESTAMP_TYPE = "timestamp_ntz"
METRES_TYPE = "decimal(7,3)"
DEGREES_TYPE = "decimal(9,6)"


class Required(Enum):
    """When a column's NOT NULL constraint applies."""

    ALWAYS = auto()
    IF_STRICT = auto()
    NEVER = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: Required = Required.IF_STRICT


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, keys and constraints.

    ``parents`` are the tables it references by foreign key. Each foreign key column has the same
    name as the parent's key. ``checks`` maps a CHECK constraint's name to its SQL condition, which
    must not evaluate to false for any row.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return [column.name for column in self.fields]

    @property
    def id_column(self) -> str:
        """The name of the first column, which identifies a row or its parent entity."""
        return self.fields[0].name

    @property
    def schema(self) -> str:
        """The columns and their types as Spark DDL."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.fields)

    def type_of(self, name: str) -> str:
        """Return the data type of the named column."""
        return self.fields[self.columns.index(name)].data_type

    def required_columns(self, strict: bool) -> list[str]:
        """Return the non-nullable columns under the strict or the standard schema."""
        levels = {Required.ALWAYS, Required.IF_STRICT} if strict else {Required.ALWAYS}
        return [column.name for column in self.fields if column.required in levels]


@dataclass(frozen=True, eq=False, kw_only=True)
class ReadingSpec(TableSpec):
    """A gauge readings table, with its kind, main measure column and reporting interval."""

    kind: str
    measure: str
    cadence: timedelta


READING_KEY = ("station_id", "observed_at")

AGENCY = TableSpec(
    "agency",
    (
        Field("agency_code", max_length=10, required=Required.ALWAYS),
        Field("agency_name_th", max_length=200, required=Required.ALWAYS),
    ),
    primary_key=("agency_code",),
)

BASIN = TableSpec(
    "basin",
    (
        Field("basin_code", max_length=2, required=Required.ALWAYS),
        Field("basin_name_th", max_length=100, required=Required.ALWAYS),
    ),
    primary_key=("basin_code",),
)

PROVINCE = TableSpec(
    "province",
    (
        Field("province_code", max_length=2, required=Required.ALWAYS),
        Field("province_name_th", max_length=100, required=Required.ALWAYS),
    ),
    primary_key=("province_code",),
)

QUALITY_FLAG = TableSpec(
    "quality_flag",
    (
        Field("quality_code", max_length=1, required=Required.ALWAYS),
        Field("quality_name_th", max_length=100, required=Required.ALWAYS),
        Field("usable_for_report", "boolean", required=Required.ALWAYS),
    ),
    primary_key=("quality_code",),
)

STATION = TableSpec(
    "station",
    (
        Field("station_id", "bigint", required=Required.ALWAYS),
        Field("station_code", max_length=20, required=Required.ALWAYS),
        Field("station_name_th", max_length=200, required=Required.ALWAYS),
        Field("basin_code", max_length=2),
        Field("province_code", max_length=2),
        Field("agency_code", max_length=10),
        Field("latitude", DEGREES_TYPE, required=Required.ALWAYS),
        Field("longitude", DEGREES_TYPE, required=Required.ALWAYS),
        Field("vertical_datum", max_length=20, required=Required.ALWAYS),
    ),
    primary_key=("station_id",),
    unique_key=("station_code",),
    parents=(BASIN, PROVINCE, AGENCY),
)

STATION_RULE = TableSpec(
    "station_rule",
    (
        Field("station_id", "bigint", required=Required.ALWAYS),
        Field("effective_from", TIMESTAMP_TYPE, required=Required.ALWAYS),
        Field("effective_to", TIMESTAMP_TYPE, required=Required.NEVER),
        Field("riverbed_level_m_msl", METRES_TYPE),
        Field("bank_level_m_msl", METRES_TYPE),
        Field("rule_version", max_length=40),
    ),
    primary_key=("station_id", "effective_from"),
    parents=(STATION,),
    checks={
        "bed_below_bank": "riverbed_level_m_msl < bank_level_m_msl",
        "period_not_empty": "effective_from < effective_to",
    },
)

RAINFALL = ReadingSpec(
    "rainfall_15min",
    (
        Field("rainfall_id", "bigint", required=Required.ALWAYS),
        Field("station_id", "bigint"),
        Field("observed_at", TIMESTAMP_TYPE),
        Field("rainfall_mm", "decimal(8,2)", required=Required.NEVER),
        Field("quality_code", max_length=1),
        Field("received_at", TIMESTAMP_TYPE),
    ),
    primary_key=("rainfall_id",),
    unique_key=READING_KEY,
    parents=(STATION, QUALITY_FLAG),
    checks={"rain_not_negative": "rainfall_mm >= 0"},
    kind="rain",
    measure="rainfall_mm",
    cadence=QUARTER_HOUR,
)

WATER_LEVEL = ReadingSpec(
    "water_level_hourly",
    (
        Field("water_level_id", "bigint", required=Required.ALWAYS),
        Field("station_id", "bigint"),
        Field("observed_at", TIMESTAMP_TYPE),
        Field("water_level_m_msl", METRES_TYPE, required=Required.NEVER),
        Field("discharge_cms", "decimal(10,2)", required=Required.NEVER),
        Field("vertical_datum", max_length=20),
        Field("quality_code", max_length=1),
        Field("received_at", TIMESTAMP_TYPE),
    ),
    primary_key=("water_level_id",),
    unique_key=READING_KEY,
    parents=(STATION, QUALITY_FLAG),
    kind="level",
    measure="water_level_m_msl",
    cadence=HOUR,
)

RULE_CHANGE = TableSpec(
    "rule_change",
    (
        Field("change_id", "bigint"),
        Field("station_id", "bigint"),
        Field("effective_from", TIMESTAMP_TYPE),
        Field("riverbed_level_m_msl", METRES_TYPE),
        Field("bank_level_m_msl", METRES_TYPE),
        Field("rule_version"),
        Field("withdrawn", "boolean"),
        Field("received_at", TIMESTAMP_TYPE),
    ),
    primary_key=("change_id",),
    parents=(STATION,),
)

STATION_CHANGE = TableSpec(
    "station_change",
    (
        Field("change_id", "bigint"),
        *STATION.fields,
        Field("cancelled", "boolean"),
        Field("received_at", TIMESTAMP_TYPE),
    ),
    primary_key=("change_id",),
)

QUALITY_FLAG_CHANGE = TableSpec(
    "quality_flag_change", QUALITY_FLAG.fields, primary_key=QUALITY_FLAG.primary_key
)

FEED_MAPPING = TableSpec(
    "feed_mapping",
    (
        Field("feed_code"),
        Field("reading_kind"),
        Field("file_encoding"),
        Field("field_separator"),
        Field("station_field"),
        Field("time_field"),
        Field("value_field"),
        Field("quality_field"),
        Field("time_pattern"),
        Field("utc_offset_minutes", "int"),
        Field("unit_factor", "decimal(8,4)"),
        Field("missing_markers", "array<string>"),
        Field("vertical_datum"),
    ),
    primary_key=("feed_code",),
)

RAW_FILE = TableSpec(
    "raw_file",
    (Field("dataset_id"), Field("feed_code"), Field("file_bytes", "binary")),
    primary_key=("dataset_id",),
)

MANIFEST = TableSpec(
    "dataset_manifest",
    (
        Field("dataset_id"),
        Field("source_url"),
        Field("retrieved_at", "date"),
        Field("sha256"),
        Field("license"),
        Field("data_owner"),
        Field("status"),
    ),
)

HELD_FILE = TableSpec(
    "held_files",
    (
        Field("dataset_id"),
        Field("path"),
        Field("byte_count", "bigint"),
        Field("reason"),
    ),
    primary_key=("path",),
)

LOOKUPS = (AGENCY, BASIN, PROVINCE, QUALITY_FLAG)
DIMENSIONS = (*LOOKUPS, STATION, STATION_RULE)
READINGS = (RAINFALL, WATER_LEVEL)
WAREHOUSE = (*DIMENSIONS, *READINGS)
