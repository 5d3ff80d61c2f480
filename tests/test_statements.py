"""Compare each job with its reference SQL or, if it has none, a brute-force implementation."""

import pytest

from gaugehouse.jobs import JOBS
from gaugehouse.operators.joins import BROADCAST_LIMIT_KEY, SINGLE_TASK_LIMIT_KEY
from gaugehouse.sql_specs import has_statement
from tests import brute_force
from tests.compare import assert_has_rows, assert_matches_statement

REFERENCE_IMPLEMENTATIONS = {
    "stage_raw_files": brute_force.staged_lines,
    "stage_observations": brute_force.typed_lines,
    "landing_ingest": brute_force.landed_readings,
    "landing_to_report": brute_force.landed_report,
    "stream_landing_files": brute_force.file_ledger,
    "storm_tracks": brute_force.storms,
    "rain_map_fill": brute_force.rain_maps,
    "level_clipped_baseline": brute_force.clipped_baselines,
}
EXACT_JOBS = [
    name for name in JOBS if has_statement(name) or name in REFERENCE_IMPLEMENTATIONS
]
# The edge-case dataset (`awkward`) has no river with a rating curve; `sample` covers this job.
EXACT_JOBS.remove("discharge_gap_fill")


def assert_job_matches_reference(spark, name: str, folder: str) -> None:
    assert_result_matches_reference(JOBS[name](spark, folder), name, folder)


def assert_result_matches_reference(result, name: str, folder: str) -> None:
    if name in REFERENCE_IMPLEMENTATIONS:
        assert_has_rows(result, REFERENCE_IMPLEMENTATIONS[name](folder))
    else:
        assert_matches_statement(result, name, folder)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_edge_case_data(spark, awkward, name):
    assert_job_matches_reference(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_situation_audit",
        "situation_distribution",
        "top_provinces_by_rain",
        "acceptance_suite",
        "stage_observations",
        "storm_tracks",
        "level_clipped_baseline",
        "neighbour_rain_check",
        "discharge_gap_fill",
    ],
)
def test_matches_reference_on_sample_data(spark, sample, name):
    assert_job_matches_reference(spark, name, sample)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_situation_audit",
        "daily_station_summary",
        "report_lost_levels",
        "rule_as_of_levels",
        "level_sensor_checks",
        "correction_audit",
        "observation_load",
        "stage_observations",
        "report_as_received",
        "stream_hourly_situation",
    ],
)
def test_matches_reference_with_large_table_join_strategies(
    spark, configure, awkward, name
):
    configure(BROADCAST_LIMIT_KEY, "0")
    configure(SINGLE_TASK_LIMIT_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_job_matches_reference(spark, name, awkward)
