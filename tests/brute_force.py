"""Brute-force Python reference implementations of the jobs that have no SQL spec."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from itertools import product
from math import floor
from pathlib import Path
from statistics import fmean, mean, pvariance
from tempfile import TemporaryDirectory

from gaugehouse.sources.schemas import READINGS
from gaugehouse.sql_specs import render_statement
from tests.awkward import TIME_FORMATS
from tests.builders import SPECS, read_rows, write_network
from tests.compare import run_duckdb_query

FIELD_ROLES = ("station", "time", "value", "quality")
# Decimal scale and exclusive upper bound on the absolute value, by reading kind.
VALUE_LIMITS = {"rain": (2, 1_000_000), "level": (3, 10_000)}


def staged_files(folder: str) -> list[tuple[dict, dict | None, str, list[dict]]]:
    """Return a (file, feed mapping, file state, staged lines) tuple for each raw file."""
    feeds = {feed["feed_code"]: feed for feed in read_rows(folder, "feed_mapping")}
    files = [
        (file, feeds.get(file["feed_code"])) for file in read_rows(folder, "raw_file")
    ]
    return [(file, feed, *_split_file(file, feed)) for file, feed in files]


def staged_lines(folder: str) -> list[dict]:
    return [line for *_, lines in staged_files(folder) for line in lines]


def typed_lines(folder: str) -> list[dict]:
    stations = sorted(read_rows(folder, "station"), key=lambda row: -row["station_id"])
    station_ids = {row["station_code"]: row["station_id"] for row in stations}
    quality_codes = {row["quality_code"] for row in read_rows(folder, "quality_flag")}
    return [
        _parse_line(line, feed, station_ids, quality_codes)
        for _, feed, _, lines in staged_files(folder)
        for line in lines
    ]


def file_ledger(folder: str) -> list[dict]:
    accepted_times = defaultdict(list)
    for line in typed_lines(folder):
        if not line["reject_reason"]:
            accepted_times[line["dataset_id"]].append(line["observed_at"])
    return [
        {
            "dataset_id": file["dataset_id"],
            "file_state": state,
            "byte_count": len(file["file_bytes"]),
            "accepted_lines": len(times := accepted_times[file["dataset_id"]]),
            "rejected_lines": len(lines) - len(times),
            "first_observed_at": min(times, default=None),
            "last_observed_at": max(times, default=None),
        }
        for file, _, state, lines in staged_files(folder)
    ]


def landed_readings(folder: str) -> list[dict]:
    checksums = {
        file["dataset_id"]: sha256(file["file_bytes"]).hexdigest()
        for file in read_rows(folder, "raw_file")
    }
    valid_dataset_ids = {
        entry["dataset_id"]
        for entry in read_rows(folder, "dataset_manifest")
        if not entry["sha256"]
        or entry["sha256"].lower() == checksums.get(entry["dataset_id"])
    }
    stored = {
        (kind, row["station_id"], row["observed_at"]): (
            row[measure],
            row["quality_code"],
        )
        for kind, name, measure in [
            ("rain", "current_rain", "rainfall_mm"),
            ("level", "current_levels", "water_level_m_msl"),
        ]
        for row in _run_statement(folder, name)
    }
    latest_by_key = {}
    for line in sorted(
        typed_lines(folder), key=lambda line: (line["dataset_id"], line["line_no"])
    ):
        if line["dataset_id"] in valid_dataset_ids and not line["reject_reason"]:
            key = line["reading_kind"], line["station_id"], line["observed_at"]
            is_unchanged = stored.get(key) == (
                line["reading_value"],
                line["quality_code"],
            )
            action = (
                "inserted"
                if key not in stored
                else "unchanged" if is_unchanged else "updated"
            )
            latest_by_key[key] = line | {
                "stored_value": stored.get(key, [None])[0],
                "merge_action": action,
            }
    return list(latest_by_key.values())


def landed_report(folder: str) -> list[dict]:
    tables = {spec.name: read_rows(folder, spec.name) for spec in SPECS}
    discharge = {
        (row["station_id"], row["observed_at"]): row["discharge_cms"]
        for row in _run_statement(folder, "current_levels")
    }
    datums = {
        feed["feed_code"]: feed["vertical_datum"] for feed in tables["feed_mapping"]
    }
    feed_codes = {file["dataset_id"]: file["feed_code"] for file in tables["raw_file"]}
    for line in landed_readings(folder):
        (spec,) = (spec for spec in READINGS if spec.kind == line["reading_kind"])
        upsert_fields = {
            spec.measure: line["reading_value"],
            "discharge_cms": discharge.get((line["station_id"], line["observed_at"])),
            "vertical_datum": datums[feed_codes[line["dataset_id"]]],
            "received_at": datetime(9999, 1, 1),
        }
        if line["merge_action"] != "unchanged":
            tables[spec.name].append(line | upsert_fields)
    with TemporaryDirectory() as temp_dir:
        new_rows = _run_statement(
            write_network(Path(temp_dir), **tables), "current_situation_publish"
        )
    old_rows = _run_statement(folder, "current_situation_publish")
    old_rows = {(row["station_id"], row["report_hour"]): row for row in old_rows}
    for row in new_rows:
        old_row = old_rows.get((row["station_id"], row["report_hour"]))
        row["change_kind"] = (
            "kept" if old_row == row else "updated" if old_row else "inserted"
        )
    return new_rows


def storms(folder: str) -> list[dict]:
    cells = _get_station_cells(folder)
    unvisited = [
        row | {"cell": cells[row["station_id"]]}
        for row in _run_statement(folder, "full_rain_hours")
        if row["rain"] >= 5 and row["station_id"] in cells
    ]
    storm_rows = []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            component += [other for other in unvisited if _are_adjacent(member, other)]
            unvisited = [
                other for other in unvisited if not _are_adjacent(member, other)
            ]
        first_hour, first_station = min(
            (row["report_hour"], row["station_id"]) for row in component
        )
        storm_rows.append(
            {
                "first_hour": first_hour,
                "first_station_id": first_station,
                "last_hour": max(row["report_hour"] for row in component),
                "station_hours": len(component),
                "station_count": len({row["station_id"] for row in component}),
                "cell_count": len({row["cell"] for row in component}),
                "peak_1h_mm": max(row["rain"] for row in component),
            }
        )
    return storm_rows


def rain_maps(folder: str) -> list[dict]:
    cells = _get_station_cells(folder)
    grid = set(product(range(90, 170), range(985, 1045)))
    daily_totals = defaultdict(lambda: defaultdict(list))
    for row in _run_statement(folder, "full_rain_days"):
        if cells.get(row["station_id"]) in grid:
            daily_totals[row["rain_date"]][cells[row["station_id"]]].append(row["rain"])
    rows = []
    for day, frontier in daily_totals.items():
        unfilled, fill_round = set(grid), 0
        while frontier:
            filled = {cell: fmean(values) for cell, values in frontier.items()}
            unfilled -= filled.keys()
            frontier = defaultdict(list)
            for (y, x), rain in filled.items():
                rows.append(
                    dict(
                        rain_date=day,
                        cell_y=y,
                        cell_x=x,
                        fill_round=fill_round,
                        rain_mm=rain,
                    )
                )
                for cell in unfilled.intersection(
                    product((y - 1, y, y + 1), (x - 1, x, x + 1))
                ):
                    frontier[cell].append(rain)
            fill_round += 1
    return rows


def clipped_baselines(folder: str) -> list[dict]:
    levels_by_station = defaultdict(list)
    for row in _run_statement(folder, "good_levels"):
        levels_by_station[row["station_id"]].append(row["water_level_m_msl"])
    rows = []
    for station_id, levels in levels_by_station.items():
        history = [levels]
        while len(history) < 2 or history[-1] != history[-2]:
            exact_levels = [Fraction(level) for level in history[-1]]
            mean_level, variance = mean(exact_levels), pvariance(exact_levels)
            history.append(
                [
                    x
                    for x in history[-1]
                    if (Fraction(x) - mean_level) ** 2 <= 9 * variance
                ]
            )
        inliers = history[-1]
        rows.append(
            {
                "station_id": station_id,
                "round_count": len(history) - 2,
                "kept_count": len(inliers),
                "removed_count": len(levels) - len(inliers),
                "mean_level": float(mean_level),
                "stddev_level": float(variance) ** 0.5,
                "min_level": min(inliers),
                "max_level": max(inliers),
            }
        )
    return rows


def _split_file(file: dict, feed: dict | None) -> tuple[str, list[dict]]:
    if feed is None:
        return "unknown_feed", []
    try:
        text = file["file_bytes"].decode(feed["file_encoding"]).removeprefix("\N{BOM}")
    except UnicodeDecodeError:
        return "undecodable", []
    lines = text.replace("\r\n", "\n").split("\n")
    fields = [
        [field.strip(" ") for field in line.split(feed["field_separator"])]
        for line in lines
    ]
    header = [_ascii_upper(name) for name in fields[0]]
    column_mapping = {
        f"{role}_text": _ascii_upper(feed[f"{role}_field"]) for role in FIELD_ROLES
    }
    if not set(column_mapping.values()) <= set(header):
        return "bad_header", []
    rows = []
    for index in range(1, len(lines)):
        if lines[index]:
            well_formed = len(fields[index]) == len(header)
            row = {
                "dataset_id": file["dataset_id"],
                "line_no": index + 1,
                "well_formed": well_formed,
            }
            for column, name in column_mapping.items():
                row[column] = (
                    (fields[index][header.index(name)] or None) if well_formed else None
                )
            rows.append(row)
    return "staged", rows


def _parse_line(line: dict, feed: dict, station_ids: dict, quality_codes: set) -> dict:
    is_missing = line["value_text"] in (None, *feed["missing_markers"])
    row = line | {
        "reading_kind": feed["reading_kind"],
        "station_id": station_ids.get(_ascii_upper(line["station_text"])),
        "observed_at": _parse_time(line["time_text"] or "", feed),
        "reading_value": None if is_missing else _parse_value(line["value_text"], feed),
        "quality_code": _ascii_upper(line["quality_text"]),
    }
    checks = {
        "malformed": not line["well_formed"],
        "bad_time": row["observed_at"] is None,
        "bad_value": not is_missing and row["reading_value"] is None,
        "unknown_station": row["station_id"] is None,
        "unknown_quality": row["quality_code"] not in quality_codes,
    }
    return row | {
        "reject_reason": next(
            (reason for reason, failed in checks.items() if failed), None
        )
    }


def _parse_time(text: str, feed: dict) -> datetime | None:
    time_format = TIME_FORMATS[feed["time_pattern"]]
    try:
        time = datetime.strptime(text, time_format)
    except ValueError:
        return None
    offset = timedelta(minutes=420 - feed["utc_offset_minutes"])
    return time + offset if time.strftime(time_format) == text else None


def _parse_value(text: str, feed: dict) -> Decimal | None:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    scale, limit = VALUE_LIMITS[feed["reading_kind"]]
    exact_value = Fraction(text) * Fraction(feed["unit_factor"])
    magnitude = Decimal(floor(abs(exact_value) * 10**scale + Fraction(1, 2))).scaleb(
        -scale
    )
    return None if magnitude >= limit else -magnitude if exact_value < 0 else magnitude


def _ascii_upper(text: str | None) -> str | None:
    return text and text.encode().upper().decode()


def _get_station_cells(folder: str) -> dict[int, tuple[int, int]]:
    return {
        row["station_id"]: (floor(row["latitude"] * 10), floor(row["longitude"] * 10))
        for row in read_rows(folder, "station")
        if row["latitude"] or row["longitude"]
    }


def _are_adjacent(left: dict, right: dict) -> bool:
    within_hour = abs(left["report_hour"] - right["report_hour"]) <= timedelta(hours=1)
    return within_hour and all(
        abs(a - b) <= 1 for a, b in zip(left["cell"], right["cell"])
    )


def _run_statement(folder: str, name: str) -> list[dict]:
    return run_duckdb_query(folder, render_statement(name)).to_pylist()
