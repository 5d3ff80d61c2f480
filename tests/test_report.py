"""Tests for the report's business rules, using hand-written rows."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugehouse.functions import situation
from gaugehouse.operators.constraints import IntegrityError
from gaugehouse.operators.report import current_report, build_wide_report
from gaugehouse.plans.reporting import certified, stored
from gaugehouse.sources.schemas import WAREHOUSE
from gaugehouse.sources.tables import Tables, write_table
from tests.builders import (
    make_rule_change,
    at,
    default_tables,
    level,
    rain,
    rain_hour,
    rule,
    station,
)
from tests.compare import assert_matches_statement, values

# Inputs: level, reading overrides, (riverbed, bank). Expected: percent, label, completeness.
LABEL_CASES = [
    ("3.9", {}, (4, 8), "-2.50", "CRITICAL_LOW", True),
    ("4.4", {}, (4, 8), "10.00", "CRITICAL_LOW", True),
    ("4.401", {}, (4, 8), "10.03", "LOW", True),
    ("5.2", {}, (4, 8), "30.00", "LOW", True),
    ("5.201", {}, (4, 8), "30.03", "NORMAL", True),
    ("6.8", {}, (4, 8), "70.00", "NORMAL", True),
    ("6.801", {}, (4, 8), "70.03", "HIGH", True),
    ("8", {}, (4, 8), "100.00", "HIGH", True),
    ("8.001", {}, (4, 8), "100.03", "OVER_BANK", True),
    ("21.001", {}, (0, 30), "70.00", "HIGH", True),
    (None, {}, (4, 8), None, "CRITICAL_LOW", True),
    (
        "9",
        {"quality_code": "S", "vertical_datum": "X"},
        (4, 8),
        "125.00",
        "NO_DATA",
        False,
    ),
    ("9", {"vertical_datum": "X"}, (4, 8), "125.00", "DATUM_MISMATCH", False),
    ("6", {"vertical_datum": None}, (4, 8), "50.00", "NORMAL", False),
    ("8", {}, (8, 8), None, "CRITICAL_LOW", True),
    ("9", {}, (8, 8), None, "OVER_BANK", True),
    ("3", {}, (8, 4), "125.00", "HIGH", True),
    ("-999", {}, ("7.999", 8), None, "CRITICAL_LOW", True),
]
# Inputs: one hour's values and flags. Expected: sum, reading count, usable count, completeness.
RAIN_CASES = [
    ([1, 2, 3, 4], "VPVV", 10, 4, 4, True),
    ([0, 0, 0, 0], "VVVV", 0, 4, 4, True),
    ([1, 2, 3, 4], "VSVV", 8, 4, 3, False),
    ([1, None, 3, 4], "VVVV", 8, 4, 3, False),
    ([1, 2, 3, 4], "V?VV", 8, 3, 3, False),
    ([None] * 4, "MMMM", None, 4, 0, False),
    ([1] * 5, "VVVVV", 5, 5, 5, False),
    ([], "", None, None, None, False),
]


def test_labels_at_every_threshold(spark, network):
    rules = []
    levels = []
    rain_rows = []
    expected = []
    for hour, (height, overrides, (riverbed, bank), percent, *status) in enumerate(
        LABEL_CASES
    ):
        thresholds = {"riverbed_level_m_msl": riverbed, "bank_level_m_msl": bank}
        rules.append(rule(1, at(hour), at(hour + 1), **thresholds))
        levels.append(level(at(hour), height, **overrides))
        rain_rows += rain_hour(hour)
        expected.append((at(hour), percent and Decimal(percent), *status))
    folder = network(
        station_rule=rules, water_level_hourly=levels, rainfall_15min=rain_rows
    )
    certified.hourly_situation(spark, folder)
    columns = [
        "report_hour",
        "channel_capacity_percent",
        "water_situation",
        "is_complete",
    ]
    assert values(spark.table("vw_hourly_situation"), *columns) == expected


def test_missing_rainfall_is_not_treated_as_zero(spark, network):
    rain_rows = [
        rain(at(hour, 14 * slot), value, flag)
        for hour, (amounts, flags, *_) in enumerate(RAIN_CASES)
        for slot, (value, flag) in enumerate(zip(amounts, flags))
    ]
    levels = [level(at(hour)) for hour in range(len(RAIN_CASES))]
    folder = network(
        water_level_hourly=levels, rainfall_15min=rain_rows + rain_hour(20)
    )
    report = certified.hourly_situation_audit(spark, folder)
    columns = [
        "report_hour",
        "rainfall_1h_mm",
        "reading_count",
        "usable_count",
        "is_complete",
    ]
    assert values(report, *columns) == [
        (at(n), *case[2:]) for n, case in enumerate(RAIN_CASES)
    ]


def test_percent_and_band_are_exact_at_every_millimetre(spark):
    metres = ((F.col("id") - 1000) * Decimal("0.001")).cast("decimal(7,3)")
    banks = F.explode(F.lit([Decimal("4.000"), Decimal("0.007"), Decimal("1.600")]))
    df = spark.range(6001).select(metres.alias("level"), banks.alias("bank"))
    fill = situation.channel_fill(df.level, F.lit(Decimal(0)), df.bank)
    band = situation.classify_level_band(df.level, df.bank, fill)
    classified_df = df.select("*", situation.capacity_percent(fill), band)
    for height, bank, rounded_percent, label in classified_df.collect():
        exact_percent = 100 * Fraction(height) / Fraction(bank)
        assert abs(rounded_percent) * 100 == floor(
            abs(exact_percent) * 100 + Fraction(1, 2)
        )
        band_index = sum(exact_percent > threshold for threshold in (10, 30, 70, 100))
        assert (
            label == ["CRITICAL_LOW", "LOW", "NORMAL", "HIGH", "OVER_BANK"][band_index]
        )


def test_rule_matching_modes(spark, network):
    periods = {"A": (1, 3), "B": (3, 5), "C": (6, None), "D": (7, 8)}
    rules = [
        rule(1, at(start), end and at(end), rule_version=name)
        for name, (start, end) in periods.items()
    ]
    levels = [level(at(hour)) for hour in (0, 1, 3, 5, 6, 7, 8)]
    tables = Tables(spark, network(station_rule=rules, water_level_hourly=levels))

    def format_matches(report) -> str:
        matches = values(report, "report_hour", "rule_version")
        return " ".join(f"{time.hour}{version}" for time, version in matches)

    assert format_matches(build_wide_report(tables)) == "1A 3B 6C 7C 7D 8C"
    assert format_matches(current_report(tables)) == "1A 3B 6C 7D 8C"
    expected_started = "1A 3A 3B 5A 5B 6A 6B 6C 7A 7B 7C 7D 8A 8B 8C 8D"
    assert format_matches(build_wide_report(tables, "started")) == expected_started


def test_quality_policy_is_read_from_quality_flag_table(spark, network):
    inverted = [
        flag | {"usable_for_report": not flag["usable_for_report"]}
        for flag in default_tables()["quality_flag"]
    ]
    rain_rows = [rain(at(0), 1, "V"), rain(at(0, 15), 2, "S")]
    hourly_df = certified.hourly_rainfall(
        spark, network(quality_flag=inverted, rainfall_15min=rain_rows)
    )
    assert values(hourly_df, "rainfall_1h_mm") == [2]


def test_top_provinces_breaks_ties_by_name(spark, network):
    province_by_station = {1: "10", 2: "20"}
    folder = network(
        station=[
            station(station_id, province_code=code)
            for station_id, code in province_by_station.items()
        ],
        station_rule=[rule(station_id) for station_id in province_by_station],
        water_level_hourly=[
            level(at(0), station_id=station_id) for station_id in province_by_station
        ],
        rainfall_15min=rain_hour(0) + rain_hour(0, station_id=2),
    )
    assert certified.top_provinces_by_rain(spark, folder, count=1).collect() == [
        ("เหนือ", 4)
    ]


def test_publish_replaces_report_only_if_grain_is_unique(
    spark, network, target, monkeypatch
):
    def publish(hour: int):
        folder = network(water_level_hourly=[level(at(hour))])
        return values(
            stored.current_situation_publish(spark, folder, target), "report_hour"
        )

    assert publish(0) == [at(0)]
    assert publish(48) == [at(48)]
    monkeypatch.setattr(
        stored, "current_report", lambda t: current_report(t).union(current_report(t))
    )
    with pytest.raises(IntegrityError):
        publish(72)
    assert values(stored.open_current_table(spark, target).read(), "report_hour") == [
        at(48)
    ]


def test_incremental_refresh_matches_full_report_and_is_idempotent(
    spark, awkward, target
):
    changes = stored.report_incremental_refresh(spark, awkward, target)
    assert set(values(changes, "change_kind")) == {"inserted", "updated", "deleted"}
    assert stored.report_incremental_refresh(spark, awkward, target).isEmpty()
    report = stored.open_current_table(spark, target).read()
    assert_matches_statement(report, "current_situation_publish", awkward)


def test_incremental_refresh_includes_reading_with_null_received_at(
    spark, network, target
):
    levels = [level(at(-100))]
    stored.current_situation_publish(spark, network(water_level_hourly=levels), target)
    null_arrival_row = rain(at(-100), 3, received_at=None)
    folder = network(water_level_hourly=levels, rainfall_15min=[null_arrival_row])
    changes = stored.report_incremental_refresh(spark, folder, target)
    assert values(changes, "change_kind", "rainfall_1h_mm") == [("updated", 3)]


def test_rule_change_refresh_rewrites_only_affected_days_and_is_idempotent(
    spark, network, target
):
    folder = network(
        station_rule=[rule(1, at(0), at(20)), rule(1, at(24), at(72))],
        rule_change=[
            make_rule_change(1, at(0), withdrawn=True),
            make_rule_change(1, at(48), bank_level_m_msl=5),
        ],
        water_level_hourly=[level(at(hour)) for hour in (0, 24, 48, 72)],
    )
    original_files = set(
        stored.current_situation_publish(spark, folder, target).inputFiles()
    )
    changes = stored.rule_change_report_refresh(spark, folder, target)
    assert values(
        changes, "report_hour", "change_kind", "old_percent", "water_situation"
    ) == [
        (at(0), "deleted", 50, None),
        (at(48), "updated", 50, "OVER_BANK"),
        (at(72), "inserted", None, "OVER_BANK"),
    ]
    assert stored.rule_change_report_refresh(spark, folder, target).isEmpty()
    report = stored.open_current_table(spark, target).read()
    assert values(report, "channel_capacity_percent") == [50, 200, 200]
    assert len(original_files.intersection(report.inputFiles())) == 1


def test_each_certified_result_includes_its_source_period(spark, network, target):
    folder = network(
        water_level_hourly=[level(at(2)), level(at(5))], rainfall_15min=rain_hour(2)
    )
    labelled_rows = certified.top_provinces_by_rain(
        spark, folder, data_label="trial"
    ).collect()
    assert labelled_rows == [("เหนือ", 4, "trial", at(2), at(2))]
    certified.certified_results_publish(spark, folder, target, "trial")
    assert (
        spark.read.parquet(f"{target}/top_provinces_by_rain.parquet").collect()
        == labelled_rows
    )

    no_rain_folder = network(water_level_hourly=[level(at(7)), level(at(8))])
    assert certified.certified_results_publish(
        spark, no_rain_folder, target, "trial"
    ).collect() == [("completeness_summary", "false", 2, "trial", at(7), at(8))]


def test_backfill_reprocesses_partial_day_when_more_data_arrives(
    spark, network, target
):
    levels = [level(at(hour)) for hour in (-5, 11, 15)]
    stored.report_backfill(spark, network(water_level_hourly=levels[:2]), target)
    days = stored.report_backfill(spark, network(water_level_hourly=levels), target)
    assert values(days, "report_rows") == [1, 2]


def test_backfill_skips_completed_days_and_rewrites_partially_written_day(
    spark, awkward, target
):
    stored.report_backfill(
        spark, awkward, target, stop_before=date(2024, 3, 8), days_per_step=1
    )
    history_path = Path(target, "hourly_situation.parquet")
    mtimes = {
        path: path.stat().st_mtime_ns for path in history_path.glob("day=*/part-*")
    }
    assert {path.parent.name for path in mtimes} == {"day=2024-03-06", "day=2024-03-07"}
    # Simulate a truncated file left by a run that crashed mid-write.
    (history_path / "day=2024-03-08").mkdir()
    (history_path / "day=2024-03-08" / "part-0.parquet").write_bytes(b"PAR1")

    stored.report_backfill(spark, awkward, target)
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
    assert_matches_statement(
        stored.open_history_table(spark, target).read(), "hourly_situation", awkward
    )
