"""Tests for streaming jobs with out-of-order data, crashes and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse.operators.readings import filter_on_the_hour
from gaugehouse.operators.versions import has_key
from gaugehouse.sources.quarantine import get_quarantine_path
from gaugehouse.sources.schemas import RAINFALL, WATER_LEVEL
from gaugehouse.sources.tables import Tables
from gaugehouse.streaming.arrivals import ContactSessions, LateReadings
from gaugehouse.streaming.closed_hours import ClosedHours
from gaugehouse.streaming.landing import LandingFiles
from gaugehouse.streaming.rainfall import (
    HeavyRainWindows,
    HourlyRainfall,
    RainfallIngest,
)
from gaugehouse.streaming.situation import LiveReport, OverBankAlerts, SituationBoard
from tests import brute_force
from tests.builders import at, level, rain, rain_hour, read_rows, station, write_rows
from tests.compare import assert_has_rows, values
from tests.test_statements import assert_result_matches_reference

STREAMS = {
    "stream_rainfall_ingest": RainfallIngest,
    "stream_hourly_rainfall": HourlyRainfall,
    "stream_heavy_rain_windows": HeavyRainWindows,
    "stream_hourly_situation": LiveReport,
    "stream_latest_situation": SituationBoard,
    "stream_over_bank_alerts": OverBankAlerts,
    "stream_contact_sessions": ContactSessions,
    "stream_landing_files": LandingFiles,
    "stream_late_readings": LateReadings,
    "stream_closed_hours": ClosedHours,
}


class MicroBatchRunner:
    """Writes each batch to the input directory and processes it with a new job instance."""

    def __init__(self, spark, job_class, source: str, folder: Path):
        self.open = lambda: job_class(Tables(spark, source), str(folder / "target"))
        self.inbox = folder / "inbox"
        self.batches = 0

    def feed(self, batch: dict, crash: bool = False):
        """Run a batch. With ``crash``, fail after writing output but before checkpointing."""
        self.batches += 1
        for spec, rows in batch.items():
            write_rows(self.inbox / spec.name / f"{self.batches}.parquet", spec, rows)
        job = self.open()
        if not crash:
            return job.run(str(self.inbox))
        original_apply = job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise OSError("made-up power cut")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="made-up power cut"):
            job.run(str(self.inbox))
        return None


def run_out_of_order_batches(
    spark, job_class, source: str, folder: Path
) -> MicroBatchRunner:
    """Process the rows as two interleaved batches, replaying the second after a crash."""
    runner = MicroBatchRunner(spark, job_class, source, folder)
    rows_by_table = {spec: read_rows(source, spec.name) for spec in job_class.streamed}
    runner.feed({spec: rows[::2] for spec, rows in rows_by_table.items()})
    runner.feed({spec: rows[1::2] for spec, rows in rows_by_table.items()}, crash=True)
    runner.feed({})
    return runner


@pytest.mark.parametrize("name", list(STREAMS)[:7])
def test_out_of_order_and_replayed_batches_match_reference(
    spark, awkward, tmp_path, name
):
    job = run_out_of_order_batches(spark, STREAMS[name], awkward, tmp_path).open()
    assert_result_matches_reference(job.result(), name, awkward)
    if isinstance(job, LiveReport | OverBankAlerts):
        source_df = filter_on_the_hour(Tables(spark, awkward)[WATER_LEVEL]).filter(
            has_key()
        )
        assert Tables(spark, job.target)[WATER_LEVEL].count() == source_df.count()


def test_landing_files_are_staged_exactly_once(spark, awkward, tmp_path):
    job = run_out_of_order_batches(spark, LandingFiles, awkward, tmp_path).open()
    ledger = brute_force.file_ledger(awkward)
    assert_has_rows(job.result(), ledger)
    staged_df = spark.read.parquet(f"{job.target}/staged_readings.parquet")
    assert staged_df.count() == sum(row["accepted_lines"] for row in ledger)
    rejected_df = spark.read.parquet(get_quarantine_path(job.target, "lines"))
    assert rejected_df.count() == sum(row["rejected_lines"] for row in ledger)


def test_same_arrival_time_does_not_cause_lateness_across_batches(
    spark, network, tmp_path
):
    runner = MicroBatchRunner(spark, LateReadings, network(), tmp_path)
    late_row = rain(at(0), received_at=at(9))
    runner.feed(
        {
            RAINFALL: [
                rain(at(2), received_at=at(3)),
                rain(at(8), received_at=at(9)),
                late_row,
            ]
        }
    )
    next_rows = [
        late_row,
        rain(at(4), received_at=at(9)),
        rain(at(5), received_at=at(10)),
    ]
    runner.feed(
        {RAINFALL: [*next_rows, rain(at(7, 40), received_at=at(11))]}, crash=True
    )
    assert values(runner.feed({}), "observed_at", "newest_seen") == [
        (at(0), at(2)),
        (at(5), at(8)),
    ]


def test_batch_older_than_high_water_marks_is_rejected(spark, network, tmp_path):
    runner = MicroBatchRunner(spark, LateReadings, network(), tmp_path)
    runner.feed({RAINFALL: [rain(at(0), received_at=at(9))]})
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        runner.feed({RAINFALL: [rain(at(5), received_at=at(9, seconds=-1))]})


@pytest.mark.parametrize("name", STREAMS)
def test_one_file_per_batch_matches_reference(spark, configure, awkward, target, name):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    tables = Tables(spark, awkward)
    repartitioned = {
        spec: tables[spec].repartition(2) for spec in STREAMS[name].streamed
    }
    job = STREAMS[name](tables.replacing(repartitioned), target)
    job.files_per_batch = 1
    job.replay(parts=2)
    assert Path(target, "checkpoint/commits/3").exists()
    assert_result_matches_reference(job.result(), name, awkward)


def test_hour_is_emitted_once_after_both_source_watermarks_pass(
    spark, network, tmp_path
):
    runner = MicroBatchRunner(spark, ClosedHours, network(), tmp_path)
    future_dated_row = rain(at(2, 30), received_at=at(2))
    deadline_row = rain(at(3, 20), received_at=at(3, 20))
    initial_rows = [*rain_hour(2, [1, 1]), future_dated_row, deadline_row]
    levels_ahead_of_rain = [level(at(2)), level(at(9))]
    assert runner.feed(
        {RAINFALL: initial_rows, WATER_LEVEL: levels_ahead_of_rain}
    ).isEmpty()
    closing_rows = [rain(at(2, 45), 5, received_at=at(3, 20)), rain(at(3, 30))]
    runner.feed({RAINFALL: closing_rows}, crash=True)
    report = runner.feed(
        {RAINFALL: [rain(at(2), 50, received_at=at(4)), rain(at(2), 60)]}
    )
    assert values(report, "report_hour", "rainfall_1h_mm", "is_complete") == [
        (at(2), 8, True)
    ]

    job = runner.open()
    rejected_df = spark.read.parquet(get_quarantine_path(job.target, RAINFALL.name))
    assert values(rejected_df, "rainfall_mm", "reason") == [
        (50, "late"),
        (60, "hour_closed"),
    ]
    job.finish()
    assert values(job.result(), "report_hour") == [at(2), at(9)]


def test_far_future_reading_does_not_close_hours(spark, network, tmp_path):
    runner = MicroBatchRunner(
        spark, ClosedHours, network(station=[station(1), station(2)]), tmp_path
    )
    outliers = [{"station_id": 2}, {"station_id": 99}]
    first_batch = {
        RAINFALL: [*rain_hour(0), *(rain(at(9000), **outlier) for outlier in outliers)],
        WATER_LEVEL: [
            level(at(0)),
            *(level(at(9000), **outlier) for outlier in outliers),
        ],
    }
    assert runner.feed(first_batch).isEmpty()
    second_batch = {
        RAINFALL: rain_hour(1) + rain_hour(3),
        WATER_LEVEL: [level(at(1)), level(at(3))],
    }
    assert values(runner.feed(second_batch), "report_hour", "rainfall_1h_mm") == [
        (at(0), 4),
        (at(1), 4),
    ]


@pytest.mark.parametrize(
    "job_class", [LiveReport, HourlyRainfall, HeavyRainWindows, OverBankAlerts]
)
def test_late_reading_does_not_rewrite_unaffected_partitions(
    spark, network, tmp_path, job_class
):
    def list_files_for_hours_10_to_19(result) -> set[str]:
        return {path for path in result.inputFiles() if "hour=2024-03-10_1" in path}

    runner = MicroBatchRunner(spark, job_class, network(), tmp_path)
    rain_rows = rain_hour(3, [40]) + rain_hour(15, [40])
    levels = [level(at(3), 9), level(at(15), 6)]
    before_df = runner.feed({RAINFALL: rain_rows, WATER_LEVEL: levels})
    original_rows = before_df.collect()
    original_files = list_files_for_hours_10_to_19(before_df)
    after_df = runner.feed(
        {RAINFALL: [rain(at(3, 15))], WATER_LEVEL: [level(at(3), 10)]}
    )
    assert original_files and list_files_for_hours_10_to_19(after_df) == original_files
    assert sorted(after_df.collect()) != sorted(original_rows)


def test_alert_state_persists_across_batches_for_other_hours(spark, network, tmp_path):
    runner = MicroBatchRunner(spark, OverBankAlerts, network(), tmp_path)
    for hour, value in [(0, 9), (30, 9), (60, 6), (90, 6), (45, 9)]:
        alerts = runner.feed({WATER_LEVEL: [level(at(hour), value)]})
    assert values(alerts, "observed_at", "alert_kind") == [
        (at(0), "raised"),
        (at(60), "cleared"),
    ]


def test_correction_retracts_alert(spark, network, tmp_path):
    runner = MicroBatchRunner(spark, OverBankAlerts, network(), tmp_path)
    level_by_hour = {0: "8.1", 1: "7.801", 2: "8.2", 30: "7.8"}
    alerts = runner.feed(
        {WATER_LEVEL: [level(at(hour), value) for hour, value in level_by_hour.items()]}
    )
    assert values(alerts, "observed_at", "alert_kind") == [
        (at(0), "raised"),
        (at(30), "cleared"),
    ]
    corrections = [
        level(at(0), 8, received_at=at(50)),
        level(at(2), 9, "S", received_at=at(50)),
    ]
    assert runner.feed({WATER_LEVEL: corrections}).isEmpty()


def test_late_rainfall_completes_hour_and_invalid_correction_deletes_hour(
    spark, network, tmp_path
):
    runner = MicroBatchRunner(spark, LiveReport, network(), tmp_path)
    report = runner.feed({WATER_LEVEL: [level(at(2)), level(at(30))]})
    assert values(report, "is_complete") == [False, False]
    unknown_flag_row = level(at(30), flag="?", received_at=at(40))
    report = runner.feed(
        {RAINFALL: rain_hour(2) + rain_hour(3), WATER_LEVEL: [unknown_flag_row]}
    )
    assert values(report, "report_hour", "rainfall_1h_mm", "is_complete") == [
        (at(2), 4, True)
    ]


def test_rainfall_after_deadline_goes_to_side_output(spark, network, tmp_path):
    runner = MicroBatchRunner(spark, HourlyRainfall, network(), tmp_path)
    arrivals = {1: at(3, 20), 2: at(3, 20, 1), 4: None}
    batch = [
        rain(at(2, 45), value, received_at=time) for value, time in arrivals.items()
    ]
    totals = runner.feed({RAINFALL: batch * 2})
    assert values(totals, "report_hour", "rainfall_1h_mm") == [(at(2), 1)]
    assert values(runner.open().late.read(), "rainfall_mm") == [2, 4]


def test_rejected_rainfall_is_quarantined_with_reason(spark, network, tmp_path):
    runner = MicroBatchRunner(spark, RainfallIngest, network(), tmp_path)
    invalid_rows = [
        rain(None),
        rain(at(0), -1),
        rain(at(0), flag="v"),
        rain(at(0), station_id=2),
    ]
    assert runner.feed({RAINFALL: invalid_rows}).isEmpty()
    quarantined_df = spark.read.parquet(
        get_quarantine_path(runner.open().target, RAINFALL.name)
    )
    reasons = ["missing_field", "negative_rain", "unknown_quality", "unknown_station"]
    assert values(quarantined_df, "reason") == reasons


def test_replay_into_same_target_is_idempotent(spark, network, target):
    tables = Tables(
        spark, network(rainfall_15min=[rain(at(0)), rain(at(1, 30)), rain(at(3, 0, 1))])
    )
    for _ in range(2):
        assert values(ContactSessions(tables, target).run(), "rain_messages") == [1, 2]
