"""Streaming jobs for rainfall readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import HOUR, add_steps, floor_time
from gaugehouse.functions.scalars import integer_divide
from gaugehouse.functions.situation import RAIN_READINGS_PER_HOUR, null_if_unusable
from gaugehouse.operators import constraints
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.readings import (
    touched_hours,
    filter_usable,
    join_quality_flags,
    filter_to_station_hours,
)
from gaugehouse.operators.report import STATION_HOUR_KEY, roll_up_hourly_rain
from gaugehouse.operators.versions import has_key, is_within_grace_period, last_per_key
from gaugehouse.session import run_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.period_tables import (
    collect_distinct_days,
    collect_distinct_hours,
)
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import QUALITY_FLAG, RAINFALL, READING_KEY, STATION
from gaugehouse.sources.tables import Tables, publish_batch
from gaugehouse.sources.workspace import materialize
from gaugehouse.streaming.job import StreamJob, get_batch_marker


@sized_to_input
def stream_rainfall_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate incoming rainfall readings and append each to the fact table exactly once."""
    return RainfallIngest(Tables(spark, source), target).run(inbox)


def stream_hourly_rainfall(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sum rainfall per station-hour with a 20-minute grace period; store late data separately."""
    return HourlyRainfall(Tables(spark, source), target).run(inbox)


def stream_heavy_rain_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit a warning for each sliding three-hour window in which a gauge records 35 mm or more."""
    return HeavyRainWindows(Tables(spark, source), target).run(inbox)


class RainfallIngest(StreamJob):
    """Appends valid readings, deduplicated by ID.

    Duplicates fall on the same day, so only that day's partition is scanned.
    """

    streamed = (RAINFALL,)

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        schema = f"{RAINFALL.schema}, usable_mm decimal(8,2)"
        self.facts = self.daily_table(
            RAINFALL.name, schema, RAINFALL.primary_key, "observed_at"
        )

    def prepare(self, rain_df: DataFrame) -> DataFrame:
        reject_conditions = {
            "missing_field": constraints.has_missing_required_value(RAINFALL),
            "unknown_station": constraints.is_orphan(STATION),
            "unknown_quality": constraints.is_orphan(QUALITY_FLAG),
            "negative_rain": constraints.violates_check(RAINFALL),
        }
        return constraints.with_reason(
            rain_df, RAINFALL, self.tables, reject_conditions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL").select(RAINFALL.columns)
        accepted_df = join_quality_flags(
            valid_df, self.tables[QUALITY_FLAG]
        ).withColumn(
            "usable_mm",
            null_if_unusable(F.col("rainfall_mm"), F.col("usable_for_report")),
        )
        rejected_df = batch_df.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.facts.append_distinct(
                accepted_df, collect_distinct_days(valid_df, "observed_at")
            ),
            lambda: publish_batch(
                rejected_df, get_quarantine_folder(self.target), RAINFALL.name, batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.facts.read()


class HourlyRainfall(StreamJob):
    """Maintains hourly totals of the readings received within the grace period.

    Lateness is based on a reading's ``received_at`` rather than on processing time, so a replay
    produces the same hourly totals as the live run.
    """

    streamed = (RAINFALL,)
    grace = timedelta(minutes=defaults.GRACE_MINUTES)

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.timely = self.daily_table(
            "timely_rain", RAINFALL.schema, READING_KEY, "observed_at"
        )
        self.late = self.daily_table(
            "late_rain", RAINFALL.schema, RAINFALL.primary_key, "observed_at"
        )
        self.totals = self.hourly_table(
            "hourly_rainfall",
            "station_id bigint, report_hour timestamp_ntz, rainfall_1h_mm decimal(38,2), "
            "reading_count bigint, usable_count bigint",
            STATION_HOUR_KEY,
            "report_hour",
        )

    def prepare(self, rain_df: DataFrame) -> DataFrame:
        flagged_df = join_quality_flags(
            rain_df.filter(has_key()), self.tables[QUALITY_FLAG]
        )
        return flagged_df.select(
            *RAINFALL.columns, is_within_grace_period(self.grace).alias("on_time")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter("NOT on_time")
        run_concurrently(
            self.spark,
            lambda: self._recount(batch_df.filter("on_time"), batch_id),
            lambda: self.late.append_missing(
                late_df.distinct(), collect_distinct_days(late_df, "observed_at")
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _recount(self, on_time_df: DataFrame, batch_id: int) -> None:
        hours, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_hours(on_time_df, "observed_at"),
            lambda: self.timely.log(on_time_df, get_batch_marker(batch_id)),
        )
        affected_keys_df = touched_hours(on_time_df)
        readings_df = filter_to_station_hours(
            self.timely.read_hours(hours), affected_keys_df
        ).distinct()
        self.totals.replace_keys(
            affected_keys_df,
            roll_up_hourly_rain(readings_df, self.tables[QUALITY_FLAG]),
            hours,
        )


class HeavyRainWindows(StreamJob):
    """Maintains sliding-window warnings, using the maximum value in each 15-minute slot.

    The maximum is unaffected by duplicates and never decreases, so a warning can be updated but
    is never retracted.
    """

    streamed = (RAINFALL,)
    window_hours = 3
    threshold_mm = 35

    def __init__(self, tables: Tables, target: str | None = None):
        super().__init__(tables, target)
        self.quarters = [f"quarter_{index}" for index in range(RAIN_READINGS_PER_HOUR)]
        self.peaks = self.daily_table(
            "quarter_peaks",
            "station_id bigint, report_hour timestamp_ntz, "
            + ", ".join(f"{quarter} decimal(8,2)" for quarter in self.quarters),
            STATION_HOUR_KEY,
            "report_hour",
        )
        self.warnings = self.hourly_table(
            "heavy_rain_warnings",
            "station_id bigint, window_start timestamp_ntz, total_mm decimal(18,2), "
            "slot_count int, peak_mm decimal(8,2)",
            ("station_id", "window_start"),
            "window_start",
        )

    def prepare(self, rain_df: DataFrame) -> DataFrame:
        valid_df = rain_df.filter(has_key() & (F.col("rainfall_mm") >= 0))
        quarter_index = integer_divide(F.minute("observed_at"), 15)
        return filter_usable(valid_df, self.tables[QUALITY_FLAG]).select(
            "station_id",
            floor_time("observed_at", HOUR).alias("report_hour"),
            *[
                F.when(quarter_index == index, F.col("rainfall_mm")).alias(quarter)
                for index, quarter in enumerate(self.quarters)
            ],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_peaks_df = materialize(
            self._highest_per_quarter(batch_df), "quarter-peaks"
        )
        max_offset = self.window_hours - 1
        nearby_hours_df = (
            batch_peaks_df.withColumn(
                "step", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
            )
            .withColumn("report_hour", add_steps("report_hour", F.col("step"), HOUR))
            .select(*STATION_HOUR_KEY)
        )
        hours, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_hours(nearby_hours_df, "report_hour"),
            lambda: self.peaks.log(batch_peaks_df, get_batch_marker(batch_id)),
        )
        peaks_df = self.peaks.read_hours(hours)
        peaks_df = peaks_df.join(
            nearby_hours_df.distinct(), list(STATION_HOUR_KEY), "left_semi"
        )
        heavy_windows_df = materialize(self._heavy_windows(peaks_df), "heavy-windows")
        window_starts = collect_distinct_hours(heavy_windows_df, "window_start")
        # Unaffected windows at the edges are only partly read and undercount, so keeping the
        # highest total preserves their stored rows.
        versions_df = union_by_name(
            [self.warnings.read(window_starts), heavy_windows_df]
        )
        merged_df = last_per_key(
            versions_df, self.warnings.key, ["total_mm", "slot_count"]
        )
        self.warnings.replace_periods(merged_df, window_starts)

    def result(self) -> DataFrame:
        return self.warnings.read()

    def _highest_per_quarter(self, df: DataFrame) -> DataFrame:
        max_exprs = [F.max(quarter).alias(quarter) for quarter in self.quarters]
        return df.groupBy(*STATION_HOUR_KEY).agg(*max_exprs)

    def _heavy_windows(self, peaks_df: DataFrame) -> DataFrame:
        window = F.window("report_hour", f"{self.window_hours} hours", "1 hour")
        total = sum(F.coalesce(F.sum(quarter), F.lit(0)) for quarter in self.quarters)
        return (
            self._highest_per_quarter(peaks_df)
            .groupBy("station_id", window)
            .agg(
                total.cast("decimal(18,2)").alias("total_mm"),
                sum(map(F.count, self.quarters)).cast("int").alias("slot_count"),
                F.max(F.greatest(*self.quarters)).alias("peak_mm"),
            )
            .filter(F.col("total_mm") >= self.threshold_mm)
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
