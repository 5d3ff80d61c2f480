"""Tests for the data the landing jobs write. Returned rows are checked in ``test_statements``."""

import hashlib
from pathlib import Path

import pytest

from gaugehouse.operators.staging import LINES_PER_BLOCK
from gaugehouse.plans.landing.ingest import landing_ingest, landing_to_report
from gaugehouse.plans.landing.manifest import manifest_verify
from gaugehouse.plans.landing.staging import stage_observations, stage_raw_files
from gaugehouse.plans.reporting import stored
from gaugehouse.plans.warehouse.readings import rainfall_upsert
from gaugehouse.sources import landing_zone
from gaugehouse.sources.csv_files import read_csv
from gaugehouse.sources.quarantine import get_quarantine_path
from gaugehouse.sources.schemas import DIMENSIONS, MANIFEST, RAINFALL, WATER_LEVEL
from gaugehouse.sources.tables import Tables, write_table
from tests import brute_force
from tests.builders import at, feed, level, rain, raw_file, read_rows
from tests.compare import assert_same_rows, values


def test_staging_files_round_trip_and_skip_reasons_are_recorded(spark, awkward, target):
    lines_df = stage_raw_files(spark, awkward, target)
    written_df = read_csv(spark, f"{target}/staging", lines_df.schema.toDDL())
    assert_same_rows(written_df.toArrow(), lines_df.toArrow())

    expected = {
        file["dataset_id"]: "header_only" if state == "staged" else state
        for file, _, state, rows in brute_force.staged_files(awkward)
        if not rows
    }
    assert len(set(expected.values())) == 4
    skipped = read_rows(target, "skipped_files")
    assert {row["dataset_id"]: row["reason"] for row in skipped} == expected


def test_line_numbers_are_preserved_across_blocks(spark, network, target):
    line_numbers = range(2, 2 * LINES_PER_BLOCK + 2)
    lines = [
        f"G1,{at(0)},{line_no},V" if line_no % 7 else "" for line_no in line_numbers
    ]
    stage_observations(spark, network(raw_file=[raw_file("long", *lines)]), target)
    staged = {
        row["line_no"]: row["reading_value"]
        for row in read_rows(target, "staged_readings")
    }
    assert staged == {line_no: line_no for line_no in line_numbers if line_no % 7}


def test_landing_folder_can_replace_raw_file_and_manifest_tables(
    spark, network, tmp_path
):
    content = raw_file("", f"G1,{at(2)},1.5,V")["file_bytes"]
    for name in ("march 10.csv", "again.txt"):
        (tmp_path / "raw/plain").mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw/plain" / name).write_bytes(content)
    entry = f"march 10,,2024-03-11,{hashlib.sha256(content).hexdigest()},,,"
    (tmp_path / "manifest.csv").write_text(f"{','.join(MANIFEST.columns)}\n{entry}\n")

    folder = network()
    audit_df = manifest_verify(spark, folder, landing=str(tmp_path))
    assert values(audit_df, "dataset_id", "verdict", "copy_of") == [
        ("again", "unlisted", None),
        ("march 10", "verified", "again"),
    ]
    typed_df = stage_observations(spark, folder, landing=str(tmp_path))
    assert (
        values(typed_df, "station_id", "observed_at", "reading_value")
        == [(1, at(2), 1.5)] * 2
    )


def test_ingest_upserts_valid_lines_and_is_idempotent(spark, network, target):
    folder = network(
        feed_mapping=[
            feed(),
            feed("river", reading_kind="level", vertical_datum="VD2003"),
        ],
        raw_file=[
            raw_file(
                "a",
                f"G1,{at(0)},1,V",
                f"G1,{at(1)},20,V",
                f"G1,{at(30)},3,P",
                "G1,soon,4,V",
            ),
            raw_file("b", f"G1,{at(0)},7.5,V", feed_code="river"),
            raw_file("altered", f"G1,{at(0)},99,V"),
            raw_file("stray", feed_code="unheard-of"),
        ],
        dataset_manifest=[
            *[{"dataset_id": name} for name in ("a", "b", "stray")],
            {"dataset_id": "altered", "sha256": "00"},
        ],
        rainfall_15min=[rain(at(-30), 5), rain(at(0), 1), rain(at(1), 2)],
        water_level_hourly=[level(at(0), 6, discharge_cms=42)],
    )
    raw_bytes = Path(folder, "raw_file.parquet").read_bytes()

    def ingest_and_collect() -> list[list]:
        landing_ingest(spark, folder, target)
        tables = Tables(spark, target)
        return [
            tables[spec].orderBy("observed_at").collect()
            for spec in (RAINFALL, WATER_LEVEL)
        ]

    rain_rows, level_rows = ingest_and_collect()
    assert [row.rainfall_mm for row in rain_rows] == [5, 1, 20, 3]
    assert len({row.rainfall_id for row in rain_rows} - {None}) == 4
    assert [row[3:6] for row in level_rows] == [(7.5, 42, "VD2003")]
    assert ingest_and_collect() == [rain_rows, level_rows]

    files_df, lines_df = (
        spark.read.parquet(get_quarantine_path(target, name))
        for name in ("files", "lines")
    )
    assert dict(files_df.collect()) == {
        "altered": "checksum_mismatch",
        "stray": "unknown_feed",
    }
    assert values(lines_df, "reject_reason", "rejected_line") == [
        ("bad_time", "G1,soon,4,V")
    ]
    assert Path(folder, "raw_file.parquet").read_bytes() == raw_bytes


def test_landing_keeps_empty_and_oddly_named_files(
    spark, network, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(landing_zone, "MAX_FILE_BYTES", 100)
    files = [raw_file(name, f"G1,{at(2)},1,V") for name in ("_u", ".d", "50% [a]")]
    files.append(raw_file("empty") | {"file_bytes": b""})
    rejected_files = [
        raw_file("k"),
        raw_file("k", feed_code="other"),
        raw_file("huge", "x" * 100),
    ]
    for file in files + rejected_files:
        path = tmp_path / "raw" / file["feed_code"] / f"{file['dataset_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    (tmp_path / "manifest.csv").write_text(
        f"{','.join(MANIFEST.columns)}\nempty,,,,,,\n"
    )
    folder = network(raw_file=files, dataset_manifest=[{"dataset_id": "empty"}])

    audit_rows = set(manifest_verify(spark, folder, str(tmp_path)).collect())
    assert audit_rows == {
        *manifest_verify(spark, folder).collect(),
        ("k", "id_collision", 0, None, None),
        ("huge", "too_large", 0, None, None),
    }
    staged_df = stage_raw_files(spark, folder, target, str(tmp_path))
    assert_same_rows(staged_df.toArrow(), stage_raw_files(spark, folder).toArrow())
    assert [row["dataset_id"] for row in read_rows(target, "skipped_files")] == [
        "empty"
    ]
    quarantine_df = spark.read.parquet(get_quarantine_path(target, "held_files"))
    assert values(quarantine_df, "dataset_id") == ["huge", "k", "k"]


def corrected_download(network) -> str:
    """Build a network whose raw file corrects an old and a very late reading from 2 to 20 mm."""
    return network(
        raw_file=[raw_file("a", f"G1,{at(-99)},20,V", f"G1,{at(1)},20,V")],
        dataset_manifest=[{"dataset_id": "a"}],
        rainfall_15min=[rain(at(-99), 2), rain(at(1), 2, received_at=at(9000))],
        water_level_hourly=[level(at(hour)) for hour in (-99, 1, 2)],
    )


def test_ingested_correction_updates_report_and_survives_stale_upsert(
    spark, network, target
):
    folder = corrected_download(network)
    stored.current_situation_publish(spark, folder, target)
    landing_ingest(spark, folder, target)
    for spec in DIMENSIONS:
        write_table(Tables(spark, folder)[spec], target, spec)
    stored.report_incremental_refresh(spark, target, target)
    assert values(rainfall_upsert(spark, folder, target), "rainfall_mm") == [20, 20]
    assert values(
        stored.open_current_table(spark, target).read(), "rainfall_1h_mm"
    ) == [None, 20, 20]


def test_rerun_recovers_from_failure_before_report_merge(
    spark, network, target, monkeypatch
):
    folder = corrected_download(network)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("gaugehouse.plans.landing.ingest.merge_changes", lambda *_: 1 / 0)
        landing_to_report(spark, folder, target)
    report_df = landing_to_report(spark, folder, target)
    hourly_rows = values(report_df, "rainfall_1h_mm", "change_kind")
    assert hourly_rows == [(None, "kept"), (20, "updated"), (20, "updated")]
    assert values(Tables(spark, target)[RAINFALL], "rainfall_mm") == [20, 20]
