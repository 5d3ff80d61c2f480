"""Streaming jobs that analyse message arrival times rather than measured values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import floor_time, seconds_between
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.joins import is_hot_key, join_aggregates
from gaugehouse.operators.readings import build_hour_prefilter
from gaugehouse.operators.runs import sessionize_intervals, station_time_window
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.period_tables import collect_distinct_days
from gaugehouse.sources.schemas import RAINFALL, READING_KEY, READINGS
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.job import OutOfOrderError, StreamJob, get_batch_marker

ARRIVAL_KEY = ["station_id", "received_at"]


@sized_to_input
def stream_late_readings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Flag rain readings that arrive more than 20 minutes behind their station's high-water mark."""
    return LateReadings(Tables(spark, source), target).run(inbox)


def stream_contact_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize each station's messages by arrival time, with a maximum gap of 90 minutes."""
    return ContactSessions(Tables(spark, source), target).run(inbox)


class LateReadings(StreamJob):
    """Compares each reading with its station's high-water mark: the latest event time seen so far.

    Flags are final, so a batch is rejected if it has a reading received before its station's last
    processed arrival. Readings received in the same second do not affect each other, but may be
    split across batches. The high-water mark is therefore stored for each station's last two
    arrival times.
    """

    streamed = (RAINFALL,)
    needs_arrival_order = True
    tolerance = timedelta(minutes=20)

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        base_schema = (
            "station_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz"
        )
        self.marks = self.daily_table(
            "high_water_marks", base_schema, ARRIVAL_KEY, "received_at"
        )
        self.flagged = self.daily_table(
            "late_readings",
            f"rainfall_id bigint, {base_schema}, newest_seen timestamp_ntz, behind_seconds bigint",
            RAINFALL.primary_key,
            "received_at",
        )

    def prepare(self, rain_df: DataFrame) -> DataFrame:
        return rain_df.select("rainfall_id", *READING_KEY, "received_at").dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.marks.has_marker(get_batch_marker(batch_id)):
            return
        self._require_order(batch_df)
        arrivals_df = materialize(
            _with_high_water_mark(union_by_name([batch_df, self.marks.read()])),
            "arrivals",
        )
        late_cutoff = F.col("newest_seen") - self.tolerance
        late_arrivals_df = arrivals_df.filter(F.col("oldest") < late_cutoff)
        candidates_df = build_hour_prefilter(late_arrivals_df, "received_at")(
            batch_df, "received_at"
        )
        late_df = (
            join_aggregates(candidates_df, late_arrivals_df, ARRIVAL_KEY)
            .filter(F.col("observed_at") < late_cutoff)
            .distinct()
            .withColumn("behind_seconds", seconds_between("observed_at", "newest_seen"))
        )
        # Commit the high-water marks last, so a batch retried before then flags the same readings.
        self.flagged.append_missing(
            late_df, collect_distinct_days(late_arrivals_df, "received_at")
        )
        high_water_marks_df = (
            arrivals_df.withColumn(
                "age", F.row_number().over(station_time_window(F.desc("received_at")))
            )
            .filter("age <= 2")
            .withColumn("observed_at", F.greatest("newest", "newest_seen"))
        )
        self.marks.replace_periods(
            high_water_marks_df, self.marks.periods(), get_batch_marker(batch_id)
        )

    def result(self) -> DataFrame:
        return self.flagged.read()

    def _require_order(self, batch_df: DataFrame) -> None:
        earliest_df = batch_df.groupBy("station_id").agg(
            F.min("received_at").alias("earliest")
        )
        out_of_order_df = earliest_df.join(self.marks.read(), "station_id").filter(
            "earliest < received_at"
        )
        if row := out_of_order_df.first():
            raise OutOfOrderError(
                f"station {row.station_id} has a reading received at {row.earliest}, "
                f"but those up to {row.received_at} are already judged"
            )


class ContactSessions(StreamJob):
    """Merges a batch's messages into the stored sessions that end late enough to be affected."""

    streamed = READINGS
    longest_silence = timedelta(minutes=90)

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.sessions = self.daily_table(
            "contact_sessions",
            "station_id bigint, first_received_at timestamp_ntz, last_received_at timestamp_ntz, "
            "rain_messages bigint, level_messages bigint",
            ("station_id", "first_received_at"),
            "last_received_at",
        )

    def prepare(self, rain_df: DataFrame, levels_df: DataFrame) -> DataFrame:
        """Map each message to a session, keyed by a time bucket too short to span a session gap."""
        messages_df = union_with_label(
            {"rain": rain_df, "level": levels_df}, "kind"
        ).dropna(subset=ARRIVAL_KEY)
        return messages_df.select(
            "station_id",
            floor_time("received_at", self.longest_silence).alias("run_no"),
            F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"),
            (F.col("kind") == "rain").cast("bigint").alias("rain_messages"),
            (F.col("kind") == "level").cast("bigint").alias("level_messages"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so a batch must not be merged twice.
        marker = get_batch_marker(batch_id)
        days = (
            []
            if self.sessions.has_marker(marker)
            else collect_distinct_days(batch_df, "first_received_at")
        )
        if not days:
            return
        lookback_start = days[0] - timedelta(days=self.longest_silence.days + 1)
        affected_days = self.sessions.periods(since=lookback_start)
        intervals_df = union_by_name(
            [self.sessions.read(affected_days), _aggregate_runs(batch_df)]
        )
        sessions_df = sessionize_intervals(
            intervals_df, "first_received_at", "last_received_at", self.longest_silence
        )
        self.sessions.replace_periods(
            _aggregate_runs(sessions_df), affected_days, marker
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def _with_high_water_mark(readings_df: DataFrame) -> DataFrame:
    """For each station and arrival time, compute the latest ``observed_at`` received before it.

    The running maximum is computed within each day and combined with the maximum over earlier
    days, so no window partition holds more than one station-day of per-second rows.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    readings_df = readings_df.withColumn("day", F.col("received_at").cast("date"))
    daily_max = F.max("observed_at").alias("newest")
    prior_days_max = (
        F.max("newest")
        .over(station_time_window("day").rowsBetween(*preceding_rows))
        .alias("carried")
    )
    daily_df = (
        readings_df.groupBy("station_id", "day")
        .agg(daily_max)
        .select("station_id", "day", prior_days_max)
    )
    day_window = (
        Window.partitionBy("station_id", "day")
        .orderBy("received_at")
        .rowsBetween(*preceding_rows)
    )

    def aggregate_by_arrival(df: DataFrame) -> DataFrame:
        agg_exprs = F.max("newest").alias("newest"), F.min("oldest").alias("oldest")
        return df.groupBy(*ARRIVAL_KEY, "day").agg(*agg_exprs)

    # The aggregation, join and window share one shuffle. Hot keys are pre-aggregated to limit skew.
    intervals_df = readings_df.withColumns(
        {"newest": F.col("observed_at"), "oldest": F.col("observed_at")}
    )
    is_hot = is_hot_key(intervals_df, ["station_id", "day"])
    return (
        union_by_name(
            [
                intervals_df.filter(~is_hot),
                aggregate_by_arrival(intervals_df.filter(is_hot)),
            ]
        )
        .repartition("station_id", "day")
        .transform(aggregate_by_arrival)
        .join(daily_df, ["station_id", "day"])
        .withColumn(
            "newest_seen", F.greatest(F.max("newest").over(day_window), "carried")
        )
        .drop("day", "carried")
    )


def _aggregate_runs(intervals_df: DataFrame) -> DataFrame:
    return (
        intervals_df.groupBy("station_id", "run_no")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("rain_messages").alias("rain_messages"),
            F.sum("level_messages").alias("level_messages"),
        )
        .drop("run_no")
    )
