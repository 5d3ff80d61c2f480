"""Tests that check sketch estimates and the stratified review sample against exact results."""

import pytest

from gaugehouse.plans.network.quality import review_sample
from gaugehouse.plans.network.traffic import (
    approx_heavy_senders,
    approx_reporting_stations,
)
from gaugehouse.plans.river.flow import approx_discharge_quantiles
from tests.builders import at, rain, read_rows, station
from tests.compare import run_duckdb_query, values


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact = run_duckdb_query(
        source_dir,
        """SELECT basin_code, coalesce(observed_at::DATE::VARCHAR, 'all'), list(discharge_cms)
           FROM water_level_hourly JOIN quality_flag USING (quality_code)
           JOIN station USING (station_id) JOIN basin USING (basin_code)
           WHERE usable_for_report AND observed_at IS NOT NULL AND discharge_cms IS NOT NULL
           GROUP BY basin_code, ROLLUP (observed_at::DATE)""",
    )
    groups = {
        (basin, period): flows
        for basin, period, flows in zip(*exact.to_pydict().values())
    }
    rows = approx_discharge_quantiles(spark, source_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*g, p) for g in groups for p in (5, 50, 95, 99)
    )
    for basin, period, percent, count, estimate in rows:
        flows = sorted(groups[basin, period])
        ranks = [rank for rank, flow in enumerate(flows, start=1) if flow == estimate]
        assert count == len(flows)
        assert (
            min(abs(rank - percent * count / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_station_sketches_merge_without_double_counting(spark, network, target):
    stations = [
        station(n, province_code="10" if n < 20_000 else "20") for n in range(20_003)
    ]
    rain_rows = [rain(at(0), station_id=n) for n in range(15_000)] * 2
    rain_rows += [rain(at(24), station_id=n) for n in range(10_000, 20_003)]
    ignored_rows = [
        rain(at(48), 0),
        rain(at(48), flag="S"),
        rain(None),
        rain(at(48), station_id=-1),
    ]
    source_dir = network(station=stations, rainfall_15min=rain_rows + ignored_rows)
    rows = approx_reporting_stations(spark, source_dir, target).collect()
    expected = {
        ("10", "2024-03-10"): (30_000, 15_000),
        ("10", "2024-03-11"): (10_000, 10_000),
        ("10", "all"): (40_000, 20_000),
        ("20", "2024-03-11"): (3, 3),
        ("20", "all"): (3, 3),
        ("all", "2024-03-10"): (30_000, 15_000),
        ("all", "2024-03-11"): (10_003, 10_003),
        ("all", "all"): (40_003, 20_003),
    }
    assert {row[:2]: row[2:] for row in rows} == {
        group: (readings, pytest.approx(count, rel=0.03))
        for group, (readings, count) in expected.items()
    }
    assert len(read_rows(target, "reporting_sketches")) == 3


def test_finds_heavy_hitters_when_stations_outnumber_counters(spark, network):
    heavy_counts = {-1: 9000, -2: 600, -3: 290}
    rain_rows = [rain(at(0), station_id=n) for n in range(20_110)]
    rain_rows += [
        rain(at(0), station_id=n)
        for n, count in heavy_counts.items()
        for _ in range(count)
    ]
    rain_rows += [rain(None), rain(at(0), station_id=None)]
    result_df = approx_heavy_senders(spark, network(rainfall_15min=rain_rows))
    assert values(result_df, "station_id", "day_rows", "row_estimate") == [
        (-2, 30_000, pytest.approx(600, abs=30)),
        (-1, 30_000, pytest.approx(9000, abs=30)),
    ]


def test_review_sample_is_stratified_by_case_and_independent_of_row_order(
    spark, awkward, network
):
    rain_rows = read_rows(awkward, "rainfall_15min")
    level_rows = read_rows(awkward, "water_level_hourly")
    cases = {
        "null_rain": [row for row in rain_rows if row["rainfall_mm"] is None],
        "suspect_rain": [row for row in rain_rows if row["quality_code"] == "S"],
        "foreign_datum": [
            row for row in level_rows if row["vertical_datum"] not in (None, "VD1968")
        ],
    }
    sampled_rows = sorted(review_sample(spark, awkward).collect())
    for case, rows in cases.items():
        population = {tuple(row.values())[:3] for row in rows}
        case_sample = [row for row in sampled_rows if row.case_name == case]
        assert [row.sample_no for row in case_sample] == list(
            range(1, min(len(population), 50) + 1)
        )
        assert {row.case_size for row in case_sample} == {len(population)}
        assert len({row[3:] for row in case_sample} & population) == len(case_sample)

    reordered_dir = network(
        rainfall_15min=rain_rows[::-1] * 2, water_level_hourly=level_rows[::-1]
    )
    assert sorted(review_sample(spark, reordered_dir).collect()) == sampled_rows
    assert sorted(review_sample(spark, awkward, seed=1).collect()) != sampled_rows
