"""Tests that the heavy jobs keep task sizes and shuffle counts low as the tables grow."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gaugehouse import sizing
from gaugehouse.jobs import JOBS
from gaugehouse.models import forecasts
from gaugehouse.operators.constraints import find_unique_key_violations
from gaugehouse.operators.joins import (
    BROADCAST_LIMIT_KEY,
    SINGLE_TASK_LIMIT_KEY,
    join_dimension,
)
from gaugehouse.operators.readings import (
    get_latest_readings_by_hour,
    aggregate_valid_rain_by_hour,
    build_hour_prefilter,
    touched_hours,
)
from gaugehouse.plans.warehouse.readings import append_readings, store_latest_readings
from gaugehouse.sources.period_tables import open_reading_table
from gaugehouse.sources.schemas import RAINFALL, STATION
from gaugehouse.sources.tables import Tables, with_partition_columns, write_table
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.arrivals import LateReadings
from tests.builders import at, level, rain
from tests.compare import values
from tests.test_query_plans import get_physical_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class StopJob(Exception):
    """Raised to abort a job at the step under test."""


@pytest.fixture
def writes(monkeypatch, configure) -> dict[str, str]:
    """Record the physical plan of each Parquet write by path, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)partitioning", plan)


def test_partition_count_scales_with_input_and_stricter_settings_are_kept(
    spark, configure
):
    configure(MAX_PARTITION_BYTES_KEY, "1m")
    configure("spark.sql.parquet.compression.codec", "gzip")
    settings = sizing.get_settings_for_input_size(spark, 6 * 2**30)
    assert (
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "1024"
    )
    assert settings[MAX_PARTITION_BYTES_KEY] == str(2**20)
    assert settings["spark.sql.parquet.compression.codec"] == "gzip"


def test_key_column_of_oversized_dimension_is_still_broadcast(
    spark, configure, awkward
):
    configure(
        BROADCAST_LIMIT_KEY, str(Path(awkward, "station.parquet").stat().st_size // 2)
    )
    tables = Tables(spark, awkward)
    joined_df = join_dimension(tables[RAINFALL], tables[STATION].select("station_id"))
    assert not find_shuffles(get_physical_plan(joined_df))


def test_rain_is_deduplicated_and_aggregated_in_one_shuffle(spark, configure, network):
    corrections = [
        rain(at(), value, received_at=at(minutes=value)) for value in range(30)
    ]
    tables = Tables(spark, network(rainfall_15min=[*corrections, rain(at(0, 15), 1)]))
    assert find_shuffles(get_physical_plan(aggregate_valid_rain_by_hour(tables))) == [
        "hash"
    ]
    configure(SINGLE_TASK_LIMIT_KEY, "0")
    assert values(
        aggregate_valid_rain_by_hour(tables), "rainfall_1h_mm", "reading_count"
    ) == [(30, 2)]


def test_model_fit_reads_training_examples_without_a_join(spark, monkeypatch, network):
    def abort_with_plan(examples_df, *_):
        raise StopJob(get_physical_plan(examples_df))

    monkeypatch.setattr(forecasts.learning, "fit_classifier", abort_with_plan)
    monkeypatch.setattr(forecasts.learning, "fit_median_regression", abort_with_plan)
    with pytest.raises(StopJob) as exc_info:
        forecasts.river_outlook(spark, network(water_level_hourly=[level(at())]))
    assert "Join" not in str(exc_info.value)


def test_latest_readings_are_selected_in_the_write_shuffle(
    spark, network, target, writes
):
    rows = [rain(at(), 2, received_at=at(3)), rain(at(), 1), rain(None, 3)]
    table = open_reading_table(spark, target, RAINFALL)
    store_latest_readings(
        table, Tables(spark, network(rainfall_15min=rows))[RAINFALL], RAINFALL
    )
    assert [find_shuffles(plan) for plan in writes.values()] == [["range"]]
    assert values(table.read(), "rainfall_mm") == [2]


def test_prefilter_keeps_all_readings_in_requested_hours(spark, network):
    hours = [*range(130), -600_000]
    rows = [rain(at(hour, minute), hour % 3) for hour in hours for minute in (0, 59)]
    readings_df = Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    prefilter = build_hour_prefilter(
        readings_df.filter("rainfall_mm = 0 AND minute(observed_at) = 0"), "observed_at"
    )
    assert values(prefilter(readings_df), "rainfall_mm") == [0] * 90


def test_replace_keys_with_prefilter_preserves_unmatched_rows(spark, network, target):
    existing_rows = [rain(at(), 1), rain(at(0, 15), 2), rain(at(5), 3), rain(at(30), 4)]
    table = open_reading_table(spark, target, RAINFALL)
    table.append(Tables(spark, network(rainfall_15min=existing_rows))[RAINFALL])
    new_df = Tables(spark, network(rainfall_15min=[rain(at(), 5), rain(at(1), 6)]))[
        RAINFALL
    ]
    table.replace_keys(
        new_df, new_df, [at().date()], build_hour_prefilter(new_df, "observed_at")
    )
    assert values(table.read(), "rainfall_mm") == [2, 3, 4, 5, 6]


def test_affected_hours_are_filtered_and_deduplicated_in_one_shuffle_per_side(
    spark, network
):
    rows = [
        rain(at(), 1),
        rain(at(), 2, received_at=at(3)),
        rain(at(0, 15), 3),
        rain(at(1), 4),
    ]
    readings_df = Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    hours_df = materialize(
        touched_hours(readings_df.filter("rainfall_mm = 1")), "hours"
    )
    latest_df = get_latest_readings_by_hour(readings_df, RAINFALL, hours_df)
    assert find_shuffles(get_physical_plan(latest_df)) == ["hash", "hash"]
    assert values(latest_df, "rainfall_mm") == [2, 3]


def test_append_compares_only_conflicting_stored_readings(
    spark, network, target, writes
):
    existing_rows = [rain(at(hour), 1) for hour in range(9)]
    table = open_reading_table(spark, target, RAINFALL)
    table.append(Tables(spark, network(rainfall_15min=existing_rows))[RAINFALL])
    duplicate_id_row = rain(at(50), 3, rainfall_id=existing_rows[2]["rainfall_id"])
    batch_folder = network(
        rainfall_15min=[
            existing_rows[0],
            rain(at(1), 2),
            duplicate_id_row,
            rain(at(10), 4),
        ]
    )
    rejected_df = append_readings(table, Tables(spark, batch_folder), RAINFALL)
    assert values(rejected_df, "rainfall_mm", "reason") == [
        (2, "duplicate_key"),
        (3, "duplicate_id"),
    ]
    assert values(table.read(), "rainfall_mm") == [1] * 9 + [4]
    (conflicts_path,) = (path for path in writes if "/rivals-" in path)
    assert set(values(spark.read.parquet(conflicts_path), "observed_at")) == {
        at(0),
        at(1),
        at(2),
    }


@pytest.mark.parametrize("task_limit", ["0", "1000000"])
def test_incoming_batch_is_shuffled_once(
    spark, configure, network, target, writes, task_limit
):
    configure(SINGLE_TASK_LIMIT_KEY, task_limit)
    hot_key_rows = [
        rain(at(), value, received_at=at(minutes=value)) for value in range(1, 31)
    ]
    tables = Tables(
        spark, network(rainfall_15min=[*hot_key_rows, hot_key_rows[0], rain(at(1), 7)])
    )
    table = open_reading_table(spark, target, RAINFALL)
    assert (
        values(append_readings(table, tables, RAINFALL), "reason")
        == ["duplicate_key"] * 29
    )
    assert values(table.read(), "rainfall_mm") == [1, 7]
    assert [
        find_shuffles(plan) for path, plan in writes.items() if "/piles" in path
    ] == [["range"]]


def test_observed_hour_avoids_calendar_functions_and_preserves_nulls(spark, network):
    rows = [rain(at(2, 30), 1), rain(None, 2), rain(at(-600_000, 59), 3)]
    result_df = with_partition_columns(
        Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    )
    assert "hour(" not in get_physical_plan(result_df)
    expected = [(1, at(2)), (2, None), (3, at(-600_000))]
    assert values(result_df, "rainfall_mm", "observed_hour") == expected


def test_duplicates_are_dropped_in_the_write_shuffle(spark, network, target, writes):
    rows = [rain(at(), 1), rain(at(), 2), rain(None, 3)] * 2
    readings_df = Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    write_table(readings_df, target, RAINFALL, distinct=True)
    assert [find_shuffles(plan) for plan in writes.values()] == [["range"]]
    assert values(Tables(spark, target)[RAINFALL], "rainfall_mm") == [1, 2, 3]


def test_unique_key_check_uses_one_shuffle_unless_keys_are_skewed(
    spark, configure, network
):
    rows = [*[rain(at(), 1) for _ in range(15)], rain(None, 1)] * 2 + [rain(at(1), 1)]
    readings_df = Tables(spark, network(rainfall_15min=rows))[RAINFALL]
    assert find_shuffles(
        get_physical_plan(find_unique_key_violations(readings_df, RAINFALL))
    ) == ["hash"]
    configure(SINGLE_TASK_LIMIT_KEY, "0")
    violations_df = find_unique_key_violations(readings_df, RAINFALL)
    assert values(violations_df, "row_count", "id_count") == [(2, 1), (30, 15)]


def test_append_distinct_deduplicates_in_one_shuffle(spark, network, target, writes):
    readings_df = Tables(
        spark, network(rainfall_15min=[rain(at(), 1), rain(at(1), 2)] * 2)
    )[RAINFALL]
    table = open_reading_table(spark, target, RAINFALL)
    for batch_df in (readings_df.filter("rainfall_mm = 1"), readings_df):
        table.append_distinct(batch_df, [at().date()])
    assert [find_shuffles(plan) for plan in writes.values()] == [["range"], ["range"]]
    assert values(table.read(), "rainfall_mm") == [1, 2]


def test_arrivals_are_shuffled_once_with_daily_watermarks(
    spark, network, target, writes
):
    rows = [rain(at(2), 1), rain(at(), 1, received_at=at(30))]
    job = LateReadings(Tables(spark, network(rainfall_15min=rows)), target)
    job.apply(job.prepare(job.tables[RAINFALL]), 0)
    (plan,) = (plan for path, plan in writes.items() if "/arrivals-" in path)
    assert not re.search(r"hashpartitioning\([^)]*received_at", plan)
    assert values(job.result(), "behind_seconds") == [7200]
