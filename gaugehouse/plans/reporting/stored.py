"""Publishing, incremental refresh and backfill of the persisted report tables."""

import logging
from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import DAY, to_timestamp_ntz
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.constraints import IntegrityError, find_duplicate_keys
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.readings import (
    build_hour_prefilter,
    filter_on_the_hour,
    touched_hours,
)
from gaugehouse.operators.report import (
    STATION_HOUR_KEY,
    current_report,
    build_situation_report,
)
from gaugehouse.operators.rules import resolve_rule_overlaps, join_rules
from gaugehouse.operators.versions import split_by_arrival
from gaugehouse.plans.warehouse.rule_history import rule_history_merge
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.period_tables import DailyTable, collect_distinct_days
from gaugehouse.sources.schemas import READING_KEY, READINGS, STATION_RULE, WATER_LEVEL
from gaugehouse.sources.tables import Tables, get_table_path
from gaugehouse.sources.workspace import materialize, new_work_folder

logger = logging.getLogger(__name__)

CURRENT_SCHEMA = """
    station_id bigint, report_hour timestamp_ntz, station_code string,
    rainfall_1h_mm decimal(38,2), water_level_m_msl decimal(7,3), discharge_cms decimal(10,2),
    channel_capacity_percent decimal(8,2), water_situation string, is_complete boolean
"""
HISTORY_SCHEMA = """
    report_hour timestamp_ntz, station_code string, station_name_th string, basin_name_th string,
    province_name_th string, agency_name_th string, rainfall_1h_mm decimal(38,2),
    water_level_m_msl decimal(7,3), discharge_cms decimal(10,2),
    channel_capacity_percent decimal(8,2), water_situation string, is_complete boolean
"""
# Columns returned by an incremental refresh: the values that new readings can change.
TRACKED_COLUMNS = (
    "rainfall_1h_mm",
    "water_level_m_msl",
    "discharge_cms",
    "water_situation",
    "is_complete",
)
# Columns returned by a refresh after rule amendments.
RULE_REPORT_COLUMNS = (
    *TRACKED_COLUMNS[:2],
    "channel_capacity_percent",
    "water_situation",
    "is_complete",
)
FINISHED_DAYS_DIR = "_finished"


def open_current_table(spark: SparkSession, folder: str) -> DailyTable:
    """Open the current report table, which has one row per station and hour."""
    path = get_table_path(folder, "current_situation")
    return DailyTable(spark, path, CURRENT_SCHEMA, STATION_HOUR_KEY, "report_hour")


def open_history_table(spark: SparkSession, folder: str) -> DailyTable:
    """Open the history table of the certified report."""
    path = get_table_path(folder, "hourly_situation")
    return DailyTable(
        spark, path, HISTORY_SCHEMA, ("station_code", "report_hour"), "report_hour"
    )


def current_situation_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return the report with corrections applied, one row per station and hour."""
    return publish_current_report(
        Tables(spark, source), target or new_work_folder(spark, "report")
    ).read()


def publish_current_report(tables: Tables, target: str) -> DailyTable:
    """Stage the current report, check that its keys are unique, then replace the previous one."""
    with publishing(tables.spark, target) as staging_dir:
        staged_table = open_current_table(tables.spark, staging_dir)
        staged_table.append(current_report(tables))
        duplicate = find_duplicate_keys(staged_table.read(), STATION_HOUR_KEY).first()
        if duplicate:
            raise IntegrityError(
                f"the report holds a station-hour more than once: {duplicate}"
            )
    return open_current_table(tables.spark, target)


@sized_to_input
def report_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Refresh the stored report with readings received since ``cutoff`` and return the changes.

    If the target has no report yet, it is first built from the earlier readings. For an existing
    report, readings with a null ``received_at`` are also reprocessed, as it may not include them.
    """
    tables = Tables(spark, source)
    target = target or new_work_folder(spark, "report")
    report_table = open_current_table(spark, target)
    is_new = F.col("received_at") >= to_timestamp_ntz(cutoff)
    if report_table.is_empty():
        initial_readings = {
            spec: split_by_arrival(tables[spec], cutoff)[0] for spec in READINGS
        }
        report_table.replace_periods(
            current_report(tables.replacing(initial_readings)), periods=[]
        )
    else:
        is_new |= F.col("received_at").isNull()
    new_reading_keys = union_by_name(
        tables[spec].filter(is_new).select(*READING_KEY) for spec in READINGS
    )
    affected_hours = materialize(touched_hours(new_reading_keys), "touched-hours")
    changes = report_changes(report_table, tables, affected_hours)
    merge_changes(report_table, changes)
    return changes.select(
        *STATION_HOUR_KEY, "change_kind", *TRACKED_COLUMNS, "old_situation"
    )


@sized_to_input
def rule_change_report_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the threshold amendments, recompute the affected hours and return the changes.

    The merged rules are stored in the target alongside the report. If the target has no report
    yet, it is first built using the old rules. The refresh is idempotent.
    """
    tables = Tables(spark, source)
    target = target or new_work_folder(spark, "report")
    report_table = get_or_create_current_report(tables, target)
    rules = rule_history_merge(spark, source, target).select(STATION_RULE.columns)
    affected_hours = materialize(
        _find_hours_with_changed_thresholds(tables, rules), "touched-hours"
    )
    changes = report_changes(
        report_table, tables.replacing({STATION_RULE: rules}), affected_hours
    )
    merge_changes(report_table, changes)
    return changes.select(
        *STATION_HOUR_KEY,
        "change_kind",
        *RULE_REPORT_COLUMNS,
        "old_percent",
        "old_situation",
    )


def get_or_create_current_report(tables: Tables, target: str) -> DailyTable:
    """Open the target's current report, first publishing it from ``tables`` if there is none."""
    report_table = open_current_table(tables.spark, target)
    return (
        publish_current_report(tables, target)
        if report_table.is_empty()
        else report_table
    )


def report_changes(
    report_table: DailyTable, tables: Tables, affected_hours: DataFrame
) -> DataFrame:
    """Recompute ``affected_hours`` and return the station-hours that differ from the stored rows.

    ``tables`` must contain all readings for those hours, old and new. Each row has the new values
    plus ``change_kind``, ``old_percent`` and ``old_situation``.
    """
    days = collect_distinct_days(affected_hours, "report_hour")
    if days:
        tables = tables.observed_between(*_get_time_bounds(days))
    value_struct = F.struct(
        *[name for name in report_table.columns if name not in STATION_HOUR_KEY]
    )
    new_df = current_report(tables, hours=affected_hours)
    prefiltered_df = build_hour_prefilter(affected_hours)(
        report_table.read(days), "report_hour"
    )
    old_df = prefiltered_df.join(affected_hours, list(STATION_HOUR_KEY), "left_semi")
    change_conditions = {
        "inserted": F.col("old").isNull(),
        "deleted": F.col("new").isNull(),
    }
    changes = (
        old_df.select(*STATION_HOUR_KEY, value_struct.alias("old"))
        .join(
            new_df.select(*STATION_HOUR_KEY, value_struct.alias("new")),
            list(STATION_HOUR_KEY),
            "full",
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *STATION_HOUR_KEY,
            "new.*",
            first_matching_label(change_conditions, otherwise="updated").alias(
                "change_kind"
            ),
            F.col("old.channel_capacity_percent").alias("old_percent"),
            F.col("old.water_situation").alias("old_situation"),
        )
    )
    return materialize(changes, "report-changes")


def merge_changes(report_table: DailyTable, changes: DataFrame) -> None:
    """Apply upserts and deletes to the stored report, rewriting only the affected days."""
    upserts = changes.filter("change_kind != 'deleted'")
    report_table.replace_keys(
        changes,
        upserts,
        collect_distinct_days(changes, "report_hour"),
        build_hour_prefilter(changes),
    )


def _find_hours_with_changed_thresholds(tables: Tables, rules: DataFrame) -> DataFrame:
    """Return the level-reading hours whose riverbed or bank ``rules`` add, change or remove."""
    old_rules = resolve_rule_overlaps(tables[STATION_RULE]).drop("rule_version")
    new_rules = resolve_rule_overlaps(rules).drop("rule_version")
    changed_periods = (
        union_by_name(
            [
                old_rules.withColumn("side", F.lit(-1)),
                new_rules.withColumn("side", F.lit(1)),
            ]
        )
        .groupBy(old_rules.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    levels = filter_on_the_hour(tables[WATER_LEVEL].select(*READING_KEY))
    # If only a period's end changed, its old and new versions cancel out where they overlap.
    return (
        join_rules(levels, materialize(changed_periods, "moved-periods"))
        .groupBy(*READING_KEY, "riverbed_level_m_msl", "bank_level_m_msl")
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .transform(touched_hours)
    )


def report_backfill_resume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pause_before: date = defaults.BACKFILL_PAUSE_DATE,
) -> DataFrame:
    """Backfill the report history up to ``pause_before``, resume, and return daily summaries."""
    target = target or new_work_folder(spark, "history")
    report_backfill(spark, source, target, stop_before=pause_before)
    return report_backfill(spark, source, target)


def report_backfill(
    spark: SparkSession,
    source: str,
    target: str,
    stop_before: date = date.max,
    days_per_step: int = 10,
) -> DataFrame:
    """Write the report for each day not yet marked finished, and summarize all backfilled days.

    A day is marked only after its partition is written, so an interrupted run loses at most one
    batch and the next run overwrites any partial output. Today and the latest day with level
    readings may still receive data, so they are written but never marked.
    """
    tables = Tables(spark, source)
    history = open_history_table(spark, target)
    finished_days = {
        date.fromisoformat(day) for day in history.folder.entries(FINISHED_DAYS_DIR)
    }
    observed_days = collect_distinct_days(tables[WATER_LEVEL], "observed_at")
    today = datetime.now(
        timezone(timedelta(minutes=defaults.UTC_OFFSET_MINUTES))
    ).date()
    first_open_day = max((day for day in observed_days if day <= today), default=today)
    pending_days = [
        day for day in observed_days if day < stop_before and day not in finished_days
    ]
    logger.info(
        "backfill: %d days finished, %d to write", len(finished_days), len(pending_days)
    )
    for batch_start in range(0, len(pending_days), days_per_step):
        days = pending_days[batch_start : batch_start + days_per_step]
        report = build_situation_report(
            tables.observed_between(*_get_time_bounds(days))
        )
        history.replace_periods(
            report.filter(F.col("report_hour").cast("date").isin(days)), days
        )
        for day in days:
            if day < first_open_day:
                history.folder.mark(f"{FINISHED_DAYS_DIR}/{day}")
    return (
        history.read(finished_days.union(pending_days))
        .groupBy(F.col("report_hour").cast("date").alias("report_date"))
        .agg(
            F.count("*").alias("report_rows"),
            F.count_distinct("station_code").alias("station_count"),
            F.count_if("is_complete").alias("complete_rows"),
            F.count_if(F.col("water_situation") == "OVER_BANK").alias("over_bank_rows"),
            F.sum("rainfall_1h_mm").alias("rainfall_total_mm"),
        )
    )


def _get_time_bounds(days: Collection[date]) -> tuple[datetime, datetime]:
    return (
        datetime.combine(min(days), time()),
        datetime.combine(max(days), time()) + DAY,
    )
