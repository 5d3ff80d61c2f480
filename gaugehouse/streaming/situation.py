"""Streaming jobs that classify water levels and raise alerts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.functions.situation import channel_fill, classify_level_band
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.readings import (
    good_levels,
    filter_matching_datum,
    filter_on_the_hour,
    touched_hours,
    filter_usable,
)
from gaugehouse.operators.report import STATION_HOUR_KEY, current_report
from gaugehouse.operators.rules import resolve_rule_overlaps, join_rules
from gaugehouse.operators.runs import station_time_window
from gaugehouse.operators.versions import get_arrival_order, has_key, last_per_key
from gaugehouse.plans.reporting.stored import CURRENT_SCHEMA
from gaugehouse.session import map_concurrently, run_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.period_tables import collect_distinct_hours, open_reading_table
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    READING_KEY,
    READINGS,
    STATION,
    STATION_RULE,
    WATER_LEVEL,
    ReadingSpec,
)
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.job import StreamJob, get_batch_marker
from gaugehouse.streaming.snapshots import SnapshotStore


@sized_to_input
def stream_hourly_situation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update the hourly situation report from the rainfall and level streams."""
    return LiveReport(Tables(spark, source), target).run(inbox)


def stream_latest_situation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a table of each station's latest valid water level and its situation."""
    return SituationBoard(Tables(spark, source), target).run(inbox)


def stream_over_bank_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Raise an alert when the level exceeds the bank; clear it at a set margin below the bank."""
    return OverBankAlerts(Tables(spark, source), target).run(inbox)


class LiveReport(StreamJob):
    """Appends each batch to the reading logs and recomputes the affected station-hours from them."""

    streamed = READINGS

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.logs = {
            spec: open_reading_table(self.spark, self.target, spec) for spec in READINGS
        }
        self.periods = materialize(
            resolve_rule_overlaps(tables[STATION_RULE]), "rule-periods"
        )
        self.report = self.hourly_table(
            "live_situation", CURRENT_SCHEMA, STATION_HOUR_KEY, "report_hour"
        )

    def prepare(self, rain_df: DataFrame, levels_df: DataFrame) -> DataFrame:
        hourly_levels_df = filter_on_the_hour(levels_df)
        return union_with_label(
            {"rain": rain_df, "level": hourly_levels_df}, "kind"
        ).filter(has_key())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log(spec: ReadingSpec) -> None:
            self.logs[spec].log(
                batch_df.filter(F.col("kind") == spec.kind), get_batch_marker(batch_id)
            )

        affected_keys_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(touched_hours(batch_df), "touched-hours"),
            lambda: map_concurrently(self.spark, append_to_log, READINGS),
        )
        hours = collect_distinct_hours(affected_keys_df, "report_hour")
        readings_by_spec = {
            spec: self.logs[spec].read_hours(hours) for spec in READINGS
        }
        updates_df = current_report(
            self.tables.replacing(readings_by_spec), self.periods, affected_keys_df
        )
        self.report.replace_keys(affected_keys_df, updates_df, hours)

    def result(self) -> DataFrame:
        return self.report.read().drop("discharge_cms")


class SituationBoard(StreamJob):
    """Tracks the latest level per station in Spark's state store and upserts each batch's updates."""

    streamed = (WATER_LEVEL,)
    output_mode = "update"

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.periods = materialize(
            resolve_rule_overlaps(tables[STATION_RULE]), "rule-periods"
        )
        self.board = self.daily_table(
            "situation_board",
            "station_id bigint, water_level_id bigint, observed_at timestamp_ntz, "
            "water_level_m_msl decimal(7,3), freeboard_m decimal(8,3), water_situation string",
            ["station_id"],
            "observed_at",
        )

    def prepare(self, levels_df: DataFrame) -> DataFrame:
        usable_df = filter_usable(
            levels_df.filter(has_key()), self.tables[QUALITY_FLAG]
        )
        latest_reading = F.max(
            F.struct(
                "observed_at", *get_arrival_order(WATER_LEVEL), "water_level_m_msl"
            )
        )
        valid_df = filter_matching_datum(usable_df, self.tables[STATION])
        latest_df = valid_df.groupBy("station_id").agg(latest_reading.alias("newest"))
        return latest_df.select("station_id", "newest.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        level = F.col("water_level_m_msl")
        bank = F.col("bank_level_m_msl")
        band = classify_level_band(
            level, bank, channel_fill(level, F.col("riverbed_level_m_msl"), bank)
        )
        classified_df = join_rules(batch_df, self.periods, how="left").withColumns(
            {
                "freeboard_m": bank - level,
                "water_situation": F.when(F.col("effective_from").isNotNull(), band),
            }
        )
        combined_df = union_by_name(
            [self.board.read(), classified_df.withColumn("fresh", F.lit(True))]
        )
        latest_df = last_per_key(combined_df, ["station_id"], ["fresh"])
        self.board.replace_periods(latest_df, self.board.periods())

    def result(self) -> DataFrame:
        return self.board.read()


class OverBankAlerts(StreamJob):
    """Maintains the alert log, recomputing a station's alerts from its first conflicting hour.

    Most readings, including late ones, agree with the alert state at their time and only require
    reading their own hour. A snapshot stores the stations with an active alert at the start of
    each batch's time range, so earlier log entries are never read.
    """

    streamed = (WATER_LEVEL,)
    clearance_m = Decimal("0.2")

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.periods = materialize(
            resolve_rule_overlaps(tables[STATION_RULE]), "rule-periods"
        )
        self.levels = open_reading_table(self.spark, self.target, WATER_LEVEL)
        self.on_alert = SnapshotStore(
            self.spark, f"{self.target}/on_alert", "station_id bigint"
        )
        self.alerts = self.hourly_table(
            "over_bank_alerts",
            "station_id bigint, observed_at timestamp_ntz, alert_kind string, "
            "water_level_m_msl decimal(7,3), bank_level_m_msl decimal(7,3)",
            READING_KEY,
            "observed_at",
        )

    def prepare(self, levels_df: DataFrame) -> DataFrame:
        return filter_on_the_hour(levels_df).filter(has_key())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                batch_df.select(*READING_KEY).distinct(), "touched-hours"
            ),
            lambda: self.levels.log(batch_df, get_batch_marker(batch_id)),
        )
        hours = collect_distinct_hours(affected_keys_df, "observed_at")
        start_hour = min(hours, default=self.on_alert.read(batch_id - 1).as_of)
        # These rows have a null observed_at, so they sort first within each station.
        initial_state_df = self._raised_before(start_hour, batch_id).withColumn(
            "alert_kind", F.lit("raised")
        )
        stored_df = union_by_name(
            [initial_state_df, self.alerts.read(self.alerts.periods(since=start_hour))]
        )
        levels_df = self.levels.read_hours(hours).join(
            affected_keys_df, list(READING_KEY), "left_semi"
        )
        conflicts_df = materialize(
            _find_first_conflicts(
                stored_df, affected_keys_df, self._signals(levels_df)
            ),
            "disputed",
        )
        if since := conflicts_df.agg(F.min("reopened_at")).first()[0]:
            self._redo(stored_df, conflicts_df, since)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _raised_before(self, hour: datetime, batch_id: int) -> DataFrame:
        """Return the stations with an active alert just before ``hour``.

        Each alert event between the previous snapshot and ``hour`` toggles its station's state.
        """
        if not self.on_alert.has(batch_id):
            active_df, as_of = self.on_alert.read(batch_id - 1)
            start, end = sorted([as_of, hour])
            events_df = self.alerts.read(
                [period for period in self.alerts.periods(start) if period < end]
            )
            toggle_counts_df = (
                union_by_name([active_df, events_df]).groupBy("station_id").count()
            )
            self.on_alert.write(
                batch_id, toggle_counts_df.filter("count % 2 = 1"), hour
            )
        return self.on_alert.read(batch_id).rows

    def _redo(
        self, stored_df: DataFrame, conflicts_df: DataFrame, since: datetime
    ) -> None:
        """Recompute alerts for stations with conflicts and rewrite the hours that changed."""
        is_reopened = F.col("observed_at") >= F.col("reopened_at")

        def filter_reopened(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return join_dimension(df, conflicts_df, how=how, condition=is_reopened)

        recent_df = self.levels.read(self.levels.periods(since.date()))
        signals_df = self._signals(
            filter_reopened(
                recent_df.filter(F.col("observed_at") >= to_timestamp_ntz(since))
            )
        )
        previous_state = F.lag("alert_kind", default="cleared").over(
            station_time_window("observed_at")
        )
        alerts_df = (
            union_by_name(
                [
                    filter_reopened(stored_df, "left_anti"),
                    signals_df.withColumn("side", F.lit(1)),
                ]
            )
            .withColumn("is_change", F.col("alert_kind") != previous_state)
            .filter("is_change AND side = 1")
        )
        diff_df = (
            union_by_name(
                [alerts_df, filter_reopened(stored_df).withColumn("side", F.lit(-1))]
            )
            .groupBy(self.alerts.columns)
            .agg(F.sum("side").alias("side"))
            .filter("side != 0")
        )
        diff_df = materialize(diff_df, "alert-changes")
        hours = collect_distinct_hours(diff_df, "observed_at")
        self.alerts.replace_keys(diff_df, diff_df.filter("side = 1"), hours)

    def _signals(self, levels_df: DataFrame) -> DataFrame:
        """Return the valid readings that determine the alert state regardless of the prior state."""
        level = F.col("water_level_m_msl")
        bank = F.col("bank_level_m_msl")
        alert_kind = first_matching_label(
            {"raised": level > bank, "cleared": level <= bank - self.clearance_m}
        )
        return (
            join_rules(
                good_levels(self.tables.replacing({WATER_LEVEL: levels_df})),
                self.periods,
            )
            .select(*READING_KEY, alert_kind.alias("alert_kind"), level, bank)
            .filter(F.col("alert_kind").isNotNull())
        )


def _find_first_conflicts(
    stored_df: DataFrame, affected_keys_df: DataFrame, signals_df: DataFrame
) -> DataFrame:
    """Find each station's first affected hour that has a stored alert or contradicts its state."""
    join_keys = list(READING_KEY)
    incoming_df = affected_keys_df.join(
        signals_df.select(*join_keys, F.col("alert_kind").alias("signal")),
        join_keys,
        "left",
    )
    last_state = F.last("alert_kind", ignorenulls=True).over(
        station_time_window("observed_at")
    )
    return (
        incoming_df.withColumn("is_touched", F.lit(True))
        .join(stored_df.select(*join_keys, "alert_kind"), join_keys, "full")
        .withColumn("state", F.coalesce(last_state, F.lit("cleared")))
        .filter("is_touched AND (alert_kind IS NOT NULL OR signal != state)")
        .groupBy("station_id")
        .agg(F.min("observed_at").alias("reopened_at"))
    )
