"""Builders for test rows and tables. Rows are valid unless a test overrides their fields."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugehouse.sources import schemas
from gaugehouse.sources.schemas import TableSpec

BASE_TIME = datetime(2024, 3, 10)
SPECS = (
    *schemas.WAREHOUSE,
    schemas.RULE_CHANGE,
    schemas.STATION_CHANGE,
    schemas.QUALITY_FLAG_CHANGE,
    schemas.FEED_MAPPING,
    schemas.RAW_FILE,
    schemas.MANIFEST,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ids = count(1)


def at(hours: float = 0, minutes: int = 0, seconds: int = 0) -> datetime:
    """Return a timestamp offset from BASE_TIME, the midnight before a DST transition."""
    return BASE_TIME + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def station(station_id: int = 1, **changes) -> dict:
    return {
        "station_id": station_id,
        "station_code": f"G{station_id}",
        "station_name_th": f"สถานีที่ {station_id}",
        "basin_code": "01",
        "province_code": "10",
        "agency_code": "AG",
        "latitude": "13.75",
        "longitude": "100.5",
        "vertical_datum": "VD1968",
    } | changes


def rule(
    station_id: int = 1, start: datetime = datetime(2020, 1, 1), end=None, **changes
) -> dict:
    return {
        "station_id": station_id,
        "effective_from": start,
        "effective_to": end,
        "riverbed_level_m_msl": 4,
        "bank_level_m_msl": 8,
        "rule_version": "v1",
    } | changes


def make_rule_change(station_id: int | None, start: datetime | None, **changes) -> dict:
    new_values = rule(station_id, start, rule_version="v2")
    return new_values | {"change_id": next(_ids), "received_at": at()} | changes


def make_station_change(station_id: int | None, **changes) -> dict:
    return (
        station(station_id) | {"change_id": next(_ids), "received_at": at()} | changes
    )


def quality_flag(code: str, usable: bool = True) -> dict:
    return {"quality_code": code, "quality_name_th": code, "usable_for_report": usable}


def rain(time: datetime | None, value=1, flag: str | None = "V", **changes) -> dict:
    return (
        {"rainfall_id": next(_ids), "rainfall_mm": value}
        | _make_reading_fields(time, flag)
        | changes
    )


def rain_hour(hour: int, values=(1, 1, 1, 1), **changes) -> list[dict]:
    return [
        rain(at(hour, 15 * slot), value, **changes) for slot, value in enumerate(values)
    ]


def level(time: datetime | None, value=6, flag: str | None = "V", **changes) -> dict:
    measurements = {
        "water_level_m_msl": value,
        "discharge_cms": 10,
        "vertical_datum": "VD1968",
    }
    return (
        {"water_level_id": next(_ids)}
        | measurements
        | _make_reading_fields(time, flag)
        | changes
    )


def feed(feed_code: str = "plain", **changes) -> dict:
    return {
        "feed_code": feed_code,
        "reading_kind": "rain",
        "file_encoding": "UTF-8",
        "field_separator": ",",
        "station_field": "site",
        "time_field": "time",
        "value_field": "value",
        "quality_field": "flag",
        "time_pattern": "yyyy-MM-dd HH:mm:ss",
        "utc_offset_minutes": 420,
        "unit_factor": 1,
        "missing_markers": ["NA"],
        "vertical_datum": None,
    } | changes


def raw_file(dataset_id: str, *lines: str, feed_code: str | None = "plain") -> dict:
    content = "\n".join(["site,time,value,flag", *lines]).encode()
    return {"dataset_id": dataset_id, "feed_code": feed_code, "file_bytes": content}


def default_tables() -> dict[str, list[dict]]:
    """Return the lookup tables, one station with an open-ended rule, and one feed mapping."""
    usable_by_code = {"V": True, "P": True, "E": True, "S": False, "M": False}
    return {
        "agency": [
            {"agency_code": code, "agency_name_th": f"กรม {code}"}
            for code in ("AG", "B")
        ],
        "basin": [
            {"basin_code": code, "basin_name_th": f"ลุ่ม {code}"}
            for code in ("01", "02")
        ],
        "province": [
            {"province_code": code, "province_name_th": name}
            for code, name in {"10": "เหนือ", "20": "ใต้", "30": "ใต้"}.items()
        ],
        "quality_flag": [
            quality_flag(code, usable) for code, usable in usable_by_code.items()
        ],
        "station": [station()],
        "station_rule": [rule()],
        "feed_mapping": [feed()],
    }


def write_network(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables get their default rows, or are left empty."""
    tables = default_tables() | tables
    for spec in SPECS:
        write_rows(folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def write_rows(path: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    columns = {
        field.name: _to_arrow_array(
            [row.get(field.name) for row in rows], field.data_type
        )
        for field in spec.fields
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def _make_reading_fields(time: datetime | None, flag: str | None) -> dict:
    received_at = (time or BASE_TIME) + timedelta(minutes=5)
    return {
        "station_id": 1,
        "observed_at": time,
        "quality_code": flag,
        "received_at": received_at,
    }


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[data_type])
    precision, scale = map(
        int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    decimals = [
        None if value is None else round(Decimal(str(value)), scale) for value in values
    ]
    return pa.array(decimals, pa.decimal128(precision, scale))
