"""Incremental loads of the reading tables: appends of new readings and upserts of corrections."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators import constraints
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.joins import hint_shuffle_join
from gaugehouse.operators.loading import stage_readings
from gaugehouse.operators.readings import build_hour_prefilter
from gaugehouse.operators.versions import (
    get_arrival_order,
    first_per_key,
    has_key,
    last_per_key,
    split_by_arrival,
    deduplicate_hot_keys,
)
from gaugehouse.session import map_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.folders import get_stage_scratch_path, publishing
from gaugehouse.sources.period_tables import (
    DailyTable,
    collect_distinct_days,
    open_reading_table,
)
from gaugehouse.sources.quarantine import append_to_quarantine
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    RAINFALL,
    READING_KEY,
    READINGS,
    STATION,
    WATER_LEVEL,
    ReadingSpec,
)
from gaugehouse.sources.tables import ROWS_PER_FILE, Tables, publish_table
from gaugehouse.sources.workspace import materialize, new_work_folder


@sized_to_input
def observation_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Append incoming readings under the strict schema, and return the rejected rows with reasons.

    Existing rows are never overwritten: the first reading received for a station and time is
    kept, and later ones are rejected as ``duplicate_key``. A reading that reuses another's id is
    rejected as ``duplicate_id``. Reloading the same batch adds no readings.
    """
    tables = Tables(spark, source)
    target = target or new_work_folder(spark, "facts")

    def load_table(spec: ReadingSpec) -> tuple[str, DataFrame]:
        rejected_df = append_readings(
            open_reading_table(spark, target, spec, rows_per_file), tables, spec
        )
        append_to_quarantine(rejected_df, target, spec)
        reading_id = F.col(spec.id_column).alias("reading_id")
        return spec.name, rejected_df.select(reading_id, *READING_KEY, "reason")

    return union_with_label(dict(map_concurrently(spark, load_table, READINGS)))


def append_readings(
    target_table: DailyTable, tables: Tables, spec: ReadingSpec
) -> DataFrame:
    """Append the valid incoming readings with new keys; return the rejected rows with a reason."""
    reject_conditions = {
        "missing_field": constraints.has_missing_required_value(spec),
        "too_long": constraints.exceeds_max_length(spec),
        "unknown_station": constraints.is_orphan(STATION),
        "unknown_quality": constraints.is_orphan(QUALITY_FLAG),
        "negative_rain": constraints.violates_check(spec),
    }
    incoming_df = tables[spec]
    validate = partial(
        constraints.with_reason, spec=spec, parents=tables, faults=reject_conditions
    )
    conflicts_df = (
        None
        if target_table.is_empty()
        else _find_potential_conflicts(target_table, incoming_df, spec)
    )
    with publishing(
        tables.spark, target_table.folder.path, append=True
    ) as staging_path:
        paths = staging_path, get_stage_scratch_path(staging_path, "piles")
        resolved_df = stage_readings(
            incoming_df,
            spec,
            validate,
            first_per_key,
            *paths,
            conflicts_df,
            target_table.rows_per_file
        )
    return resolved_df.filter("reason IS NOT NULL").select(*spec.columns, "reason")


def _find_potential_conflicts(
    target_table: DailyTable, incoming_df: DataFrame, spec: ReadingSpec
) -> DataFrame:
    """Return stored readings that share an incoming id, plus incoming keys that already exist.

    Reads are pruned to the batch's days and id range, and the lookups shuffle only ids and keys.
    Rows that represent an existing key are null in every other column.
    """
    key_columns = list(READING_KEY)
    id_column = spec.id_column
    key_candidates = build_hour_prefilter(incoming_df, "observed_at")(
        target_table.read(collect_distinct_days(incoming_df, "observed_at"))
    )
    key_conflicts = key_candidates.select(key_columns).join(
        incoming_df, key_columns, "left_semi"
    )
    id_bounds = map(F.lit, incoming_df.agg(F.min(id_column), F.max(id_column)).first())
    id_candidates = target_table.read(target_table.periods()).filter(
        F.col(id_column).between(*id_bounds)
    )
    matched_ids = materialize(
        id_candidates.select(id_column).join(incoming_df, id_column, "left_semi"), "ids"
    )
    id_conflicts = id_candidates.join(
        hint_shuffle_join(matched_ids), id_column, "left_semi"
    )
    return materialize(
        union_by_name(
            [
                id_conflicts.limit(0) if matched_ids.isEmpty() else id_conflicts,
                key_conflicts,
            ]
        ),
        "rivals",
    )


def rainfall_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Upsert incoming rainfall into the table of current readings, and return that table.

    A new table is initialised with the rows received before ``cutoff``, and the rest are upserted.
    """
    target = target or new_work_folder(spark, "facts")
    target_table, incoming_df = _init_table_at_cutoff(
        Tables(spark, source), target, RAINFALL, cutoff
    )
    upsert_readings(incoming_df, target, RAINFALL)
    return target_table.read()


def level_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Upsert incoming levels into the stored table, and return it with each key's merge action.

    A new table is initialised with the rows received before ``cutoff``, and the rest are upserted.
    The inserted and updated keys are also written to ``level_merge_log``.
    """
    target = target or new_work_folder(spark, "facts")
    key_columns = list(READING_KEY)
    target_table, incoming_df = _init_table_at_cutoff(
        Tables(spark, source), target, WATER_LEVEL, cutoff
    )
    existing_df = target_table.read(collect_distinct_days(incoming_df, "observed_at"))
    merge_action = first_matching_label(
        {"inserted": F.col("water_level_id").isNull()}, otherwise="updated"
    )
    affected_df = (
        incoming_df.select(key_columns)
        .dropna()
        .distinct()
        .join(existing_df, key_columns, "left")
    )
    merge_log = affected_df.select(
        *key_columns,
        merge_action.alias("merge_action"),
        F.col("water_level_m_msl").alias("previous_level")
    )
    merge_log = publish_table(merge_log, target, "level_merge_log")
    upsert_readings(incoming_df, target, WATER_LEVEL)
    return (
        target_table.read()
        .join(merge_log, key_columns, "left")
        .fillna({"merge_action": "kept"})
        .select(*WATER_LEVEL.columns, "merge_action", "previous_level")
    )


def upsert_readings(batch_df: DataFrame, target: str, spec: ReadingSpec) -> None:
    """Upsert a batch into the target's current readings, quarantining rows without a key.

    The last received row per key is kept, whether stored or incoming, so the upsert is idempotent
    and independent of batch order.
    """
    target_table = open_reading_table(batch_df.sparkSession, target, spec)
    append_to_quarantine(
        batch_df.filter(~has_key()).withColumn("reason", F.lit("missing_key")),
        target,
        spec,
    )
    days = (
        []
        if target_table.is_empty()
        else collect_distinct_days(batch_df, "observed_at")
    )
    store_latest_readings(target_table, batch_df, spec, days)


def store_latest_readings(
    target_table: DailyTable,
    batch_df: DataFrame,
    spec: ReadingSpec,
    days: Collection[date] = (),
) -> None:
    """Write the last received row per key across the batch and the stored ``days`` partitions."""
    versions = union_by_name(
        [target_table.read(days), deduplicate_hot_keys(batch_df, spec)]
    ).select(spec.columns)
    target_table.replace_reduced(
        versions, partial(last_per_key, order=get_arrival_order(spec)), days
    )


def _init_table_at_cutoff(
    tables: Tables, target: str, spec: ReadingSpec, cutoff: datetime
) -> tuple[DailyTable, DataFrame]:
    """Return the target table, loaded up to ``cutoff`` if it is new, and the rows to upsert."""
    target_table = open_reading_table(tables.spark, target, spec)
    if not target_table.is_empty():
        return target_table, tables[spec]
    history_df, incoming_df = split_by_arrival(tables[spec], cutoff)
    upsert_readings(history_df, target, spec)
    return target_table, incoming_df
