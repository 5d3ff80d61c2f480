"""Boundary tests for each analysis threshold, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from gaugehouse.jobs import JOBS
from tests.builders import at, level, rain, rule
from tests.compare import values


@pytest.fixture
def run(spark, network):
    """Return a function that runs a job on the given tables and collects the named columns."""
    return lambda job, columns, **tables: values(
        JOBS[job](spark, network(**tables)), *columns
    )


def levels(levels_by_hour: dict) -> list[dict]:
    return [level(at(hour), level_m) for hour, level_m in levels_by_hour.items()]


def test_rain_event_ends_only_when_gap_exceeds_six_hours(run):
    rain_rows = [rain(at(0), 2), rain(at(6), 2), rain(at(9), 0), rain(at(12, 0, 1), 3)]
    columns = ["started_at", "total_mm", "peak_at", "pause_seconds"]
    assert run("rain_events", columns, rainfall_15min=rain_rows) == [
        (at(0), 4, at(0), None),
        (at(12, 0, 1), 3, at(12, 0, 1), 21_601),
    ]


def test_rolling_totals_exclude_reading_at_window_start(run):
    amounts = {
        at(0): 1,
        at(0, 0, 1): 2,
        at(21): 4,
        at(21, 0, 1): 8,
        at(23): 16,
        at(23, 0, 1): 32,
    }
    rain_rows = [
        rain(time, amount) for time, amount in (amounts | {at(24): 64}).items()
    ]
    columns = ["observed_at", "rain_1h_mm", "rain_3h_mm", "rain_24h_mm", "readings_24h"]
    *_, last_row = run("rolling_rain_totals", columns, rainfall_15min=rain_rows)
    assert last_row == (at(24), 96, 120, 126, 6)


def test_over_bank_episode_ends_at_bank_level_or_gap_and_sums_prior_24h_rain(run):
    levels_by_hour = {-25: 6, -24: 6, 0: 9, 1: 9, 2: 8, 3: "8.001", 5: 9}
    rain_rows = [rain(at(-25), 1), rain(at(-24), 2), rain(at(0), 4)]
    columns = ["first_hour", "duration_hours", "crest_hour", "rain_before_mm"]
    assert run(
        "over_bank_episodes",
        columns,
        water_level_hourly=levels(levels_by_hour),
        rainfall_15min=rain_rows,
    ) == [(at(0), 2, at(0), 2), (at(3), 1, at(3), 4), (at(5), 1, at(5), 4)]


def test_storm_response_requires_10mm_and_uses_levels_from_3h_before_to_12h_after(run):
    rain_rows = [
        rain(at(0), 10),
        rain(at(50, 0, 1), 10),
        rain(at(100), 10),
        rain(at(150), "9.99"),
    ]
    levels_by_hour = {-3: 5, 12: 6, 13: 7, 47: 5, 100: 7, 101: 6}
    columns = ["started_at", "level_before", "crest_level", "rise_m"]
    assert run(
        "storm_level_response",
        columns,
        water_level_hourly=levels(levels_by_hour),
        rainfall_15min=rain_rows,
    ) == [(at(0), 5, 6, 1), (at(50, 0, 1), None, None, None), (at(100), 7, 6, -1)]


def test_sensor_checks_flag_spikes_over_half_a_metre_and_six_hour_stuck_runs(run):
    levels_by_hour = dict(
        enumerate([6, "6.5", 6, "5.5", 6, 6, "6.501", 6, 6, "5.499", 6])
    )
    levels_by_hour |= dict.fromkeys([*range(20, 25), *range(26, 32)], 7)
    actual = run(
        "level_sensor_checks",
        ["observed_at", "finding"],
        water_level_hourly=levels(levels_by_hour),
    )
    stuck_rows = [(at(hour), "stuck") for hour in range(26, 32)]
    assert actual == [(at(6), "spike"), (at(9), "spike"), *stuck_rows]


def test_interpolation_fills_gaps_up_to_six_hours_and_rounds_half_away_from_zero(run):
    level_rows = levels({0: 0, 6: 6, 13: "-0.001", 15: "-0.002"})
    actual = run(
        "level_gap_interpolation",
        ["report_hour", "level_m"],
        water_level_hourly=level_rows,
    )
    last_three = map(Decimal, ["-0.001", "-0.002", "-0.002"])
    assert [level_m for _, level_m in actual] == [*range(7), *[None] * 6, *last_three]


def test_flow_duration_curve_rounds_ranks_up_and_includes_zero_flow(run):
    level_rows = [level(at(flow), discharge_cms=flow) for flow in range(-1, 10)]
    columns = ["exceedance_percent", "discharge_cms"]
    curve = run("flow_duration_curve", columns, water_level_hourly=level_rows)
    assert curve == [(5, 9), (10, 9), (25, 7), (50, 5), (75, 2), (90, 1), (95, 0)]


def test_delays_from_zero_to_twenty_minutes_inclusive_are_on_time(run):
    rain_rows = [
        rain(at(1), received_at=at(1, seconds=delay)) for delay in (-1, 0, 1200, 1201)
    ]
    columns = [
        "reading_count",
        "p50_seconds",
        "p95_seconds",
        "late_count",
        "early_count",
    ]
    assert run("arrival_delay_profile", columns, rainfall_15min=rain_rows * 2) == [
        (4, 0, 1201, 1, 1)
    ]


def test_reading_in_last_second_of_slot_prevents_outage(run):
    rain_rows = [rain(at(0)), rain(at(0, 29, 59), None, "M"), rain(at(0, 45))]
    columns = ["gap_start", "gap_end", "missing_slots"]
    assert run("reporting_outages", columns, rainfall_15min=rain_rows) == [
        (at(0, 30), at(0, 45), 1)
    ]


def test_versions_are_ordered_by_received_at_nulls_first_then_id(run):
    arrivals = {9: None, 3: at(1), 4: at(1), 1: at(1, 0, 1)}
    rain_rows = [
        rain(at(0), key, rainfall_id=key, received_at=time)
        for key, time in arrivals.items()
    ]
    columns = [
        "version_no",
        "reading_id",
        "replaced_id",
        "value_change",
        "delay_seconds",
    ]
    assert run("correction_audit", columns, rainfall_15min=rain_rows * 2) == [
        (2, 3, 9, -6, None),
        (3, 4, 3, 1, 0),
        (4, 1, 4, -3, 1),
    ]


def test_adjacent_rule_periods_are_valid_but_one_second_gap_or_overlap_is_flagged(run):
    periods = [
        (at(0), at(1)),
        (at(1), at(2)),
        (at(2, 0, 1), at(3, 0, 1)),
        (at(3), None),
    ]
    rules = [rule(1, *period) for period in [*periods, (at(5), at(5))]]
    assert run(
        "rule_period_faults", ["from_time", "to_time", "fault"], station_rule=rules * 2
    ) == [
        (at(2), at(2, 0, 1), "gap"),
        (at(3), at(3, 0, 1), "overlap"),
    ]


def test_rule_period_is_start_inclusive_and_end_exclusive(run):
    level_rows = [level(at(seconds=second)) for second in (-1, 0, 3599, 3600)]
    actual = run(
        "rule_as_of_levels",
        ["observed_at", "started_rules", "rule_expired"],
        station_rule=[rule(1, at(0), at(1))],
        water_level_hourly=level_rows,
    )
    assert [row[1:] for row in actual] == [(0, None), (1, False), (1, False), (1, True)]


def test_datum_mismatch_runs_ignore_gaps_and_nulls_but_are_case_sensitive(run):
    datums = {
        0: "VD2003",
        1: None,
        90: "VD2003",
        91: "vd2003",
        92: "VD1968",
        93: "vd2003",
    }
    level_rows = [
        level(at(hour), vertical_datum=datum) for hour, datum in datums.items()
    ]
    columns = ["first_observed_at", "reading_count"]
    runs = run("datum_mismatch_runs", columns, water_level_hourly=level_rows)
    assert runs == [(at(0), 2), (at(91), 1), (at(93), 1)]


def test_transitions_count_only_consecutive_hours(run):
    level_rows = levels({0: 6, 1: 6, 2: 9, 4: 6})
    columns = ["from_situation", "to_situation", "pair_share"]
    assert run("situation_transitions", columns, water_level_hourly=level_rows) == [
        ("NORMAL", "NORMAL", 0.5),
        ("NORMAL", "OVER_BANK", 0.5),
    ]


def test_wetness_is_capped_before_decay(run):
    rain_rows = [rain(at(0), 150), rain(at(2), 1)]
    actual = run(
        "antecedent_rain_index", ["report_hour", "wetness_mm"], rainfall_15min=rain_rows
    )
    assert [wetness for _, wetness in actual] == pytest.approx([100, 98, 97.04])
