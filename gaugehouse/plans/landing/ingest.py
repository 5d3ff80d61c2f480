"""End-to-end ingestion from the landing zone into the fact tables and the report."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators import staging
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.numbering import number_rows
from gaugehouse.operators.readings import build_hour_prefilter, touched_hours
from gaugehouse.operators.report import STATION_HOUR_KEY
from gaugehouse.operators.versions import last_per_key
from gaugehouse.plans.landing.manifest import (
    verify_manifest_checksums,
    compute_file_digests,
)
from gaugehouse.plans.landing.staging import stage_files
from gaugehouse.plans.reporting.stored import (
    merge_changes,
    get_or_create_current_report,
    report_changes,
)
from gaugehouse.plans.warehouse.readings import store_latest_readings, upsert_readings
from gaugehouse.session import map_concurrently, run_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.landing_zone import open_landing_tables
from gaugehouse.sources.period_tables import (
    DailyTable,
    collect_distinct_days,
    open_reading_table,
)
from gaugehouse.sources.quarantine import get_quarantine_folder
from gaugehouse.sources.schemas import (
    MANIFEST,
    RAW_FILE,
    READING_KEY,
    READINGS,
    ReadingSpec,
)
from gaugehouse.sources.tables import (
    Tables,
    conform_to_schema,
    publish_table,
    get_table_path,
)
from gaugehouse.sources.workspace import materialize, new_work_folder

CHANGE_LOG_SCHEMA = "landed_at timestamp_ntz, station_id bigint, report_hour timestamp_ntz, change_kind string"


@sized_to_input
def landing_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
    landed_at: datetime = defaults.LANDED_AT,
) -> DataFrame:
    """Verify files against the manifest, stage them, and upsert their readings into the fact tables.

    Logger downloads take precedence over telemetry, and later downloads or lines over earlier
    ones. A landed value's ``received_at`` is ``landed_at``, or just after that of the reading it
    replaces if that is later, so refreshes pick it up and older deliveries cannot overwrite it.
    Returns each landed reading with its merge action. Missing target tables are initialized from
    the source's latest readings.
    """
    target = target or new_work_folder(spark, "landing")
    tables = open_landing_tables(spark, source, landing, target)
    lines, *fact_tables = run_concurrently(
        spark,
        partial(_stage_verified_files, tables, target),
        *[partial(_open_reading_table, tables, target, spec) for spec in READINGS],
    )
    merge_results = map_concurrently(
        spark,
        lambda table_and_spec: merge_landed_readings(lines, *table_and_spec, landed_at),
        zip(fact_tables, READINGS),
    )
    return union_by_name(merge_results).select(
        "reading_kind",
        *READING_KEY,
        "dataset_id",
        "reading_value",
        "quality_code",
        "stored_value",
        "merge_action",
    )


@sized_to_input
def landing_to_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
    landed_at: datetime = defaults.LANDED_AT,
    redeliver: bool = True,
) -> DataFrame:
    """Ingest landed files into the fact tables, then refresh and return the stored report.

    Only the station-hours with a landed reading are recomputed. ``change_kind`` records how the
    ``landed_at`` batch affected each row; it is logged before the report is updated, so reruns
    are idempotent. With ``redeliver``, the source's readings are then upserted again to simulate
    a feed replay, which leaves every landed value in place.
    """
    target = target or new_work_folder(spark, "landing")
    source_tables = Tables(spark, source)
    fact_tables = map_concurrently(
        spark, partial(_open_reading_table, source_tables, target), READINGS
    )

    def read_current_tables() -> Tables:
        return source_tables.replacing(
            {spec: table.read() for spec, table in zip(READINGS, fact_tables)}
        )

    report = get_or_create_current_report(read_current_tables(), target)
    landed_readings = landing_ingest(spark, source, target, landing, landed_at)
    changes = report_changes(
        report,
        read_current_tables(),
        materialize(touched_hours(landed_readings), "touched"),
    )
    path = get_table_path(target, "landed_changes")
    key = ("landed_at", *STATION_HOUR_KEY)
    change_log = DailyTable(spark, path, CHANGE_LOG_SCHEMA, key, "landed_at")
    change_log.append_missing(
        changes.withColumn("landed_at", to_timestamp_ntz(landed_at)), [landed_at.date()]
    )
    merge_changes(report, changes)
    if redeliver:
        map_concurrently(
            spark,
            lambda spec: upsert_readings(source_tables[spec], target, spec),
            READINGS,
        )

    logged_changes = change_log.read([landed_at.date()]).filter(
        F.col("landed_at") == to_timestamp_ntz(landed_at)
    )
    annotated_report = report.read().join(
        logged_changes.drop("landed_at"), list(STATION_HOUR_KEY), "left"
    )
    return annotated_report.fillna({"change_kind": "kept"})


def find_unverified_files(tables: Tables) -> DataFrame:
    """List the files for which no manifest row has a matching or a blank checksum."""
    reason = first_matching_label(
        {"unlisted": F.col("entry_count") == 0}, otherwise="checksum_mismatch"
    )
    return (
        verify_manifest_checksums(
            compute_file_digests(tables[RAW_FILE]), tables[MANIFEST]
        )
        .filter("sha256 IS NOT NULL AND NOT has_match AND NOT has_blank")
        .select("dataset_id", reason.alias("reason"))
    )


def merge_landed_readings(
    lines: DataFrame, table: DailyTable, spec: ReadingSpec, landed_at: datetime
) -> DataFrame:
    """Upsert the accepted lines of one reading kind and return them with their merge action."""
    lines = lines.filter(F.col("reading_kind") == spec.kind)
    days = collect_distinct_days(lines, "observed_at")
    prefilter = build_hour_prefilter(lines, "observed_at")
    existing = prefilter(table.read(days)).select(
        *READING_KEY, F.struct(*spec.columns).alias("stored")
    )
    action_conditions = {
        "inserted": F.col("stored").isNull(),
        "unchanged": F.col("stored_value").eqNullSafe(F.col("reading_value"))
        & F.col("stored.quality_code").eqNullSafe(F.col("quality_code")),
    }
    classified = (
        last_per_key(lines, READING_KEY, ["dataset_id", "line_no"])
        .join(existing, list(READING_KEY), "left")
        .withColumn("stored_value", F.col("stored")[spec.measure])
        .withColumn(
            "merge_action", first_matching_label(action_conditions, otherwise="updated")
        )
    )
    classified = materialize(classified, "landed")
    received_at = F.greatest(
        to_timestamp_ntz(landed_at), F.col("stored.received_at") + timedelta(seconds=1)
    )
    changed = classified.filter("merge_action != 'unchanged'").withColumn(
        "received_at", received_at
    )
    min_id = table.read().agg(F.min(spec.id_column)).first()[0] or 0
    readings = _convert_to_readings(changed, spec, min(min_id, 0) - 1)
    table.replace_keys(
        changed, readings, days, build_hour_prefilter(changed, "observed_at")
    )
    return classified


def _stage_verified_files(tables: Tables, target: str) -> DataFrame:
    rejected_files = materialize(find_unverified_files(tables), "refused-files")
    parsed_lines = stage_files(
        tables[RAW_FILE].join(rejected_files, "dataset_id", "left_anti"), tables, target
    )
    publish_table(
        union_by_name([rejected_files, staging.list_unreadable_files(parsed_lines)]),
        get_quarantine_folder(target),
        "files",
    )
    return staging.accepted_lines(parsed_lines)


def _open_reading_table(tables: Tables, target: str, spec: ReadingSpec) -> DailyTable:
    table = open_reading_table(tables.spark, target, spec)
    if table.is_empty():
        store_latest_readings(table, tables[spec], spec)
    return table


def _convert_to_readings(
    changed: DataFrame, spec: ReadingSpec, first_id: int
) -> DataFrame:
    """Convert landed values to readings, with descending IDs to avoid colliding with gauge IDs.

    Columns that the files do not provide, such as discharge, keep their stored values.
    """
    columns = {
        name: F.col("stored")[name]
        for name in spec.columns
        if name not in changed.columns
    }
    columns |= {
        spec.id_column: first_id - F.col("position"),
        spec.measure: F.col("reading_value"),
    }
    return conform_to_schema(
        number_rows(changed, READING_KEY).withColumns(columns), spec
    )
