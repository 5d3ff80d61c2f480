"""Tests for the warehouse load jobs: stored output, idempotency and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gaugehouse.plans.warehouse import readings, release
from gaugehouse.plans.warehouse.rule_history import rule_history_merge
from gaugehouse.sources.quarantine import get_quarantine_path
from gaugehouse.sources.schemas import RAINFALL
from gaugehouse.sources.tables import Tables
from tests.builders import (
    make_rule_change,
    at,
    make_station_change,
    level,
    quality_flag,
    rain,
    read_rows,
    rule,
)
from tests.compare import assert_matches_statement, values


def read_quarantine(spark, target: str, name: str):
    return spark.read.parquet(get_quarantine_path(target, name))


def test_append_preserves_existing_rows_and_adds_no_duplicates(spark, network, target):
    first_batch = [rain(at(hour), hour) for hour in range(5)] + [rain(at(9), -1)]
    second_batch = [rain(at(0), 50, received_at=at(0)), rain(at(30), 30)]
    for batch in (first_batch, first_batch + second_batch):
        folder = network(rainfall_15min=batch)
        rejected_df = readings.observation_load(spark, folder, target, rows_per_file=2)

    reasons = ["duplicate_key", "negative_rain"]
    assert values(rejected_df, "reason") == reasons
    assert values(read_quarantine(spark, target, "rainfall_15min"), "reason") == reasons
    assert values(Tables(spark, target)[RAINFALL], "rainfall_mm") == [0, 1, 2, 3, 4, 30]
    files = Path(target, "rainfall_15min.parquet").glob("day=*/part-*")
    assert max(pq.read_metadata(path).num_rows for path in files) == 2


def test_retried_quarantine_release_loads_each_reading_once(
    spark, network, target, monkeypatch
):
    valid_row = rain(at(0), 1)
    invalid_rows = [
        rain(at(0), 2, station_id=2),
        rain(at(1), 3, "N"),
        rain(at(0), 4, "N", received_at=at(0)),
        rain(at(50), 5, "N", rainfall_id=valid_row["rainfall_id"]),
        rain(at(0), 6, station_id=3),
        rain(at(1), -7, station_id=2),
    ]
    readings.observation_load(
        spark, network(rainfall_15min=[valid_row, *invalid_rows]), target
    )
    station_changes = [
        make_station_change(2),
        make_station_change(3),
        make_station_change(3, cancelled=True),
    ]
    corrections = network(
        station_change=station_changes, quality_flag_change=[quality_flag("N")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(release, "materialize", lambda *_: 1 / 0)
        release.quarantine_release(spark, corrections, target)
    for expected_released in (2, 0):
        outcomes = values(
            release.quarantine_release(spark, corrections, target), "outcome"
        )
        assert outcomes.count("released") == expected_released
        assert values(Tables(spark, target)[RAINFALL], "rainfall_mm") == [1, 2, 3]
    assert values(
        read_quarantine(spark, target, RAINFALL.name), "rainfall_mm", "reason"
    ) == [
        (-7, "negative_rain"),
        (4, "duplicate_key"),
        (5, "duplicate_id"),
        (6, "unknown_station"),
    ]
    assert sorted(row["station_id"] for row in read_rows(target, "station")) == [1, 2]


def test_upsert_is_order_independent_and_idempotent(spark, awkward, target):
    source_df = Tables(spark, awkward)[RAINFALL]
    for bucket in (2, 0, 1, 0):
        readings.upsert_readings(
            source_df.filter(f"pmod(rainfall_id, 3) = {bucket}"), target, RAINFALL
        )
    assert_matches_statement(
        Tables(spark, target)[RAINFALL], "rainfall_upsert", awkward
    )
    null_key_df = source_df.filter(
        "station_id IS NULL OR observed_at IS NULL"
    ).distinct()
    assert (
        read_quarantine(spark, target, "rainfall_15min").count()
        == null_key_df.count()
        > 0
    )


def test_upsert_merges_entire_batch_and_rewrites_only_affected_partitions(
    spark, network, target
):
    existing_rows = [level(at(-100), 1), level(at(-60), 2)]
    readings.level_upsert(spark, network(water_level_hourly=existing_rows), target)
    unaffected_files = list(
        Path(target).glob("water_level_hourly.parquet/day=2024-03-05/part-*")
    )

    incoming_rows = [
        level(at(-60), None, received_at=at(0)),
        level(at(0), 4, received_at=None),
    ]
    merged_df = readings.level_upsert(
        spark, network(water_level_hourly=incoming_rows), target
    )
    assert values(
        merged_df, "observed_at", "water_level_m_msl", "merge_action", "previous_level"
    ) == [
        (at(-100), 1, "kept", None),
        (at(-60), None, "updated", 2),
        (at(0), 4, "inserted", None),
    ]
    assert len(read_rows(target, "level_merge_log")) == 2
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_rule_history_merge_is_idempotent(spark, network, target):
    changes = [
        make_rule_change(1, at(5), bank_level_m_msl=9),
        make_rule_change(1, at(10), withdrawn=True, bank_level_m_msl=None),
        make_rule_change(1, at(20), bank_level_m_msl=4),
        make_rule_change(2, at(20)),
    ]
    rules = [rule(1, at(0), at(10)), rule(1, at(10))]
    for _ in range(2):
        merged_df = rule_history_merge(
            spark, network(station_rule=rules, rule_change=changes), target
        )
        periods = values(
            merged_df, "effective_from", "effective_to", "bank_level_m_msl"
        )
        assert periods == [(at(0), at(5), 8), (at(5), None, 9)]
        rules = read_rows(target, "station_rule")
    quarantine_reasons = values(read_quarantine(spark, target, "rule_change"), "reason")
    assert quarantine_reasons == ["bad_thresholds", "unknown_station"]
