"""Build a lab warehouse or one of its tables, sized explicitly or to match a source network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.report import build_situation_report
from gaugehouse.plans.integrity.violations import require_integrity
from gaugehouse.plans.lab import formulas
from gaugehouse.plans.lab.formulas import LabProfile
from gaugehouse.plans.reporting.views import LAYERED_NAMESPACES, register_in_catalog
from gaugehouse.session import map_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.schemas import STATION, WAREHOUSE
from gaugehouse.sources.tables import Tables, write_table
from gaugehouse.sources.workspace import materialize, new_work_folder


def build_lab(
    spark: SparkSession,
    target: str,
    stations: int = LabProfile.stations,
    hours: int = LabProfile.hours,
    lookups: str | None = None,
) -> DataFrame:
    """Write a lab warehouse of any size and summarize its report by situation and completeness.

    ``lookups`` is a folder with the four lookup tables; it defaults to the built-in samples.
    Existing tables are replaced only if the new ones satisfy every constraint. The tables are
    registered in the catalog as ``dim.*`` and ``fact.*``, and the audit report as
    ``rpt.vw_hourly_situation``.
    """
    lookup_tables = (
        Tables(spark, lookups) if lookups else formulas.build_sample_lookups(spark)
    )
    lab_tables = formulas.generate_lab_tables(
        lookup_tables, LabProfile(stations, hours)
    )
    with publishing(spark, target) as staging_dir:
        map_concurrently(
            spark,
            lambda spec: write_table(lab_tables[spec], staging_dir, spec),
            WAREHOUSE,
        )
        require_integrity(spark, staging_dir)
    register_in_catalog(spark, target, LAYERED_NAMESPACES, audit=True)
    return (
        build_situation_report(Tables(spark, target))
        .groupBy("water_situation", "is_complete")
        .agg(
            F.count("*").alias("station_hours"),
            F.sum("rainfall_1h_mm").alias("rainfall_total_mm"),
            F.sum(F.col("channel_capacity_percent").cast("decimal(28,2)")).alias(
                "capacity_total"
            ),
        )
    )


@sized_to_input
def lab_profile_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a lab with the source's lookups and station count, and summarize its report."""
    station_count = _derive_lab_profile(Tables(spark, source)).stations
    summary = build_lab(
        spark, target or new_work_folder(spark, "lab"), station_count, lookups=source
    )
    return materialize(summary, "summary")


def lab_station_fill(spark: SparkSession, source: str) -> DataFrame:
    """Generate the stations and rules for a lab with the source's station count."""
    tables = Tables(spark, source)
    stations = formulas.generate_lab_stations(tables, _derive_lab_profile(tables))
    return _rename_lab_id_columns(stations).drop(
        "station_name_th", "effective_to", "rule_version"
    )


def lab_rainfall_fill(spark: SparkSession, source: str) -> DataFrame:
    """Generate the rainfall readings for a lab with the source's station count."""
    return _rename_lab_id_columns(
        formulas.generate_lab_rainfall(
            spark, _derive_lab_profile(Tables(spark, source))
        )
    )


def lab_level_fill(spark: SparkSession, source: str) -> DataFrame:
    """Generate the water level readings for a lab with the source's station count."""
    return _rename_lab_id_columns(
        formulas.generate_lab_levels(spark, _derive_lab_profile(Tables(spark, source)))
    )


def _derive_lab_profile(tables: Tables) -> LabProfile:
    return LabProfile(stations=tables[STATION].count())


def _rename_lab_id_columns(df: DataFrame) -> DataFrame:
    """Rename synthetic ID columns to ``*_no`` to prevent accidental joins to real network IDs."""
    return df.withColumnsRenamed(
        {
            "station_id": "station_no",
            "rainfall_id": "reading_no",
            "water_level_id": "reading_no",
        }
    )
