"""The situation report as an append-only feed, finalized hour by hour using a watermark."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import (
    HOUR,
    floor_time_nullable,
    is_within,
    start_of_hour,
    to_timestamp_ntz,
)
from gaugehouse.functions.scalars import first_matching_label, is_true
from gaugehouse.operators.constraints import is_orphan, with_reason
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.report import current_report
from gaugehouse.operators.rules import resolve_rule_overlaps
from gaugehouse.operators.versions import has_key
from gaugehouse.plans.reporting.stored import open_current_table
from gaugehouse.session import map_concurrently, run_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.period_tables import open_reading_table
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import (
    READINGS,
    STATION,
    STATION_RULE,
    WATER_LEVEL,
    ReadingSpec,
)
from gaugehouse.sources.tables import Tables, publish_batch
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.job import StreamJob, get_batch_marker
from gaugehouse.streaming.snapshots import SnapshotStore

logger = logging.getLogger(__name__)


@sized_to_input
def stream_closed_hours(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit each station-hour of the report once, as of 20 minutes after the hour ends."""
    return ClosedHours(Tables(spark, source), target).run(inbox)


class ClosedHours(StreamJob):
    """Stores on-time readings and emits each hour's report once the hour has closed.

    Each source has its own watermark: the arrival time reached by a ``quorum`` of registered
    stations, or by a majority in a smaller network. An hour closes when both watermarks pass its
    deadline, so a lagging source keeps it open and one station's clock skew cannot close it early.
    Spark's built-in watermark would follow the single latest row and silently drop late data.

    Rejected readings are quarantined with their reason. This includes out-of-order readings whose
    ``received_at`` is on time but whose batch is processed after their hour has closed.
    """

    streamed = READINGS
    needs_arrival_order = True
    grace = timedelta(minutes=defaults.GRACE_MINUTES)
    quorum = 3

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.periods = materialize(
            resolve_rule_overlaps(tables[STATION_RULE]), "rule-periods"
        )
        self.logs = {
            spec: open_reading_table(self.spark, self.target, spec) for spec in READINGS
        }
        self.report = open_current_table(self.spark, self.target)
        schema = "kind string, station_id bigint, received_at timestamp_ntz"
        self.leaders = SnapshotStore(
            self.spark, f"{self.target}/leading_stations", schema
        )

    def prepare(self, rain_df: DataFrame, levels_df: DataFrame) -> DataFrame:
        def validate(readings_df: DataFrame, spec: ReadingSpec) -> DataFrame:
            hour = F.col("hour")
            rejection_rules = {
                "missing_key": ~has_key(),
                "unknown_station": is_orphan(STATION),
                "off_the_hour": F.lit(spec is WATER_LEVEL)
                & (F.col("observed_at") != hour),
                "late": ~is_true(F.col("received_at") <= hour + (HOUR + self.grace)),
            }
            with_hour_df = readings_df.withColumn(
                "hour", floor_time_nullable("observed_at", HOUR)
            )
            return with_reason(with_hour_df, spec, self.tables, rejection_rules).drop(
                "hour"
            )

        streams = zip(READINGS, (rain_df, levels_df))
        return union_with_label(
            {spec.kind: validate(df, spec) for spec, df in streams}, "kind"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_leaders_df, open_from = self.leaders.read(batch_id - 1)
        closed_reason = first_matching_label(
            {"hour_closed": F.col("observed_at") < to_timestamp_ntz(open_from)}
        )
        batch_df = batch_df.withColumn("reason", F.coalesce("reason", closed_reason))

        def write_readings(spec: ReadingSpec) -> None:
            readings_df = batch_df.filter(F.col("kind") == spec.kind).select(
                *spec.columns, "reason"
            )
            self.logs[spec].log(
                readings_df.filter("reason IS NULL"), get_batch_marker(batch_id)
            )
            rejected_df = readings_df.filter("reason IS NOT NULL")
            publish_batch(
                rejected_df, get_quarantine_folder(self.target), spec.name, batch_id
            )

        leaders_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                self._leading(union_by_name([previous_leaders_df, batch_df])), "leaders"
            ),
            lambda: map_concurrently(self.spark, write_readings, READINGS),
        )
        closed_until = max(open_from, self._first_open_hour(leaders_df))
        self._issue(open_from, closed_until)
        self.leaders.write(batch_id, leaders_df, closed_until)

    def finish(self) -> None:
        """Emit the report for the hours that are still open."""
        self._issue(self.leaders.latest().as_of, datetime.max)

    def result(self) -> DataFrame:
        return self.report.read()

    def _leading(self, arrivals_df: DataFrame) -> DataFrame:
        """Return each source's top ``2 * quorum - 1`` registered stations by latest arrival."""
        last_arrival = F.max("received_at").alias("received_at")
        latest_df = arrivals_df.groupBy("kind", "station_id").agg(last_arrival)
        rank = F.row_number().over(
            Window.partitionBy("kind").orderBy(F.desc("received_at"))
        )
        registered_df = latest_df.dropna().join(
            self.tables[STATION], "station_id", "left_semi"
        )
        return registered_df.withColumn("place", rank).filter(
            F.col("place") < 2 * self.quorum
        )

    def _first_open_hour(self, leaders_df: DataFrame) -> datetime:
        rows, watermarks = leaders_df.collect(), []
        for spec in READINGS:
            arrival_times = sorted(
                (row.received_at for row in rows if row.kind == spec.kind), reverse=True
            )
            if not arrival_times:
                logger.info("no hour can close until %s has delivered", spec.name)
                return datetime.min
            watermarks.append(arrival_times[len(arrival_times) // 2])
        return start_of_hour(min(watermarks) - self.grace - timedelta.resolution)

    def _issue(self, start: datetime, end: datetime) -> None:
        days = [
            day
            for day in self.logs[WATER_LEVEL].periods(start.date())
            if day <= end.date()
        ]
        if start < end and days:
            in_range = is_within("observed_at", start, end)
            reading_dfs = {
                spec: table.read(days).filter(in_range)
                for spec, table in self.logs.items()
            }
            report_df = current_report(self.tables.replacing(reading_dfs), self.periods)
            self.report.append_missing(report_df, days)
