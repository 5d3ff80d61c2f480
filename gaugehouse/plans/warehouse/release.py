"""Reprocessing of quarantined readings after the stations or quality flags are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import is_true
from gaugehouse.operators.frames import union_by_name, union_with_label
from gaugehouse.operators.versions import get_arrival_order, last_per_key
from gaugehouse.plans.warehouse.readings import append_readings, observation_load
from gaugehouse.session import map_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.period_tables import open_reading_table
from gaugehouse.sources.quarantine import (
    has_quarantine,
    get_quarantine_folder,
    read_quarantine,
)
from gaugehouse.sources.schemas import (
    QUALITY_FLAG,
    QUALITY_FLAG_CHANGE,
    READING_KEY,
    READINGS,
    STATION,
    STATION_CHANGE,
    ReadingSpec,
    TableSpec,
)
from gaugehouse.sources.tables import Tables, publish_table
from gaugehouse.sources.workspace import materialize, new_work_folder


@sized_to_input
def quarantine_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the quarantined readings that pass validation against the corrected stations and flags.

    Returns each quarantined reading with its ``old_reason`` and its ``outcome``: ``released``, or
    the reason it is still rejected. Loaded readings are never overwritten. A target without a
    quarantine is first loaded from the source. Readings are removed from quarantine only after they
    are stored, so rerunning an interrupted release neither loses nor duplicates any.
    """
    target = target or new_work_folder(spark, "facts")
    if not all(has_quarantine(spark, target, spec) for spec in READINGS):
        observation_load(spark, source, target)
    corrected_tables = publish_corrections(Tables(spark, source), target)

    def release_readings(spec: ReadingSpec) -> tuple[str, DataFrame]:
        row_struct = F.struct(*spec.columns).alias("whole")
        quarantined_df = read_quarantine(spark, target, spec).withColumnRenamed(
            "reason", "old_reason"
        )
        retry_tables = corrected_tables.replacing(
            {spec: quarantined_df.select(spec.columns)}
        )
        rejected_df = append_readings(
            open_reading_table(spark, target, spec), retry_tables, spec
        )
        revalidated_df = quarantined_df.select("*", row_struct).join(
            rejected_df.select(row_struct, "reason"), "whole", "left"
        )
        revalidated_df = materialize(revalidated_df.drop("whole"), "rechecked")
        still_rejected_df = revalidated_df.filter("reason IS NOT NULL").select(
            *spec.columns, "reason", "row_count"
        )
        publish_table(still_rejected_df, get_quarantine_folder(target), spec.name)
        return spec.name, revalidated_df.select(
            F.col(spec.id_column).alias("reading_id"),
            *READING_KEY,
            "old_reason",
            F.coalesce("reason", F.lit("released")).alias("outcome"),
        )

    return union_with_label(dict(map_concurrently(spark, release_readings, READINGS)))


def publish_corrections(tables: Tables, target: str) -> Tables:
    """Apply the pending station and quality flag changes, and publish both tables to the target.

    Each station's last received change is upserted. If that change is cancelled, none is applied.
    """
    station_changes = tables[STATION_CHANGE].dropna(subset="station_id")
    station_changes = last_per_key(
        station_changes, ["station_id"], get_arrival_order(STATION_CHANGE)
    )
    changes_by_spec = {
        STATION: station_changes.filter(~is_true(F.col("cancelled"))),
        QUALITY_FLAG: tables[QUALITY_FLAG_CHANGE],
    }

    def upsert_changes(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        updates_df = changes_by_spec[spec].select(spec.columns)
        unchanged_df = tables[spec].join(updates_df, spec.id_column, "left_anti")
        return spec, publish_table(
            union_by_name([unchanged_df, updates_df]), target, spec.name
        )

    return tables.replacing(
        dict(map_concurrently(tables.spark, upsert_changes, changes_by_spec))
    )
