"""Data quality reports: flag breakdowns, revision history and samples for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import seconds_between
from gaugehouse.operators.frames import union_with_label
from gaugehouse.operators.joins import join_aggregates
from gaugehouse.operators.numbering import number_rows
from gaugehouse.operators.readings import join_quality_flags
from gaugehouse.operators.versions import has_key
from gaugehouse.plans.integrity.acceptance import build_bad_reading_conditions
from gaugehouse.sources.schemas import QUALITY_FLAG, READING_KEY, READINGS, STATION
from gaugehouse.sources.tables import Tables


def quality_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count readings by agency and raw quality code, with separate null and zero counts."""
    tables = Tables(spark, source)
    value = F.col("reading_value")
    count_exprs = {
        "row_count": F.count("*"),
        "null_values": F.count_if(value.isNull()),
        "zero_values": F.count_if(value == 0),
    }
    group_columns = ["table_name", "agency_code", "quality_code"]
    totals = (
        _union_readings(tables)
        .groupBy("table_name", "station_id", "quality_code")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .join(tables[STATION], "station_id", "left")
        .groupBy(group_columns)
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    non_null_count = F.col("row_count") - F.col("null_values")
    reportable_count = F.when(F.col("usable_for_report"), non_null_count).otherwise(0)
    return join_quality_flags(totals, tables[QUALITY_FLAG], "left").select(
        *group_columns,
        "usable_for_report",
        *count_exprs,
        reportable_count.alias("reportable_values"),
    )


def correction_audit(spark: SparkSession, source: str) -> DataFrame:
    """List each revision of a reading with the version it replaced, the value change and the delay.

    A station and timestamp can have any number of versions, too many for one window partition.
    Revised readings are therefore numbered globally and self-joined to the previous version.
    """
    key_columns = ["table_name", *READING_KEY]
    readings = _union_readings(Tables(spark, source)).filter(has_key())
    revised_keys = (
        readings.groupBy(key_columns)
        .agg((F.min("reading_id") < F.max("reading_id")).alias("is_revised"))
        .filter("is_revised")
    )
    versions = join_aggregates(
        readings, revised_keys, key_columns, "left_semi"
    ).distinct()
    versions = number_rows(versions, [*key_columns, "received_at", "reading_id"])
    start_positions = versions.groupBy(key_columns).agg(
        F.min("position").alias("start")
    )
    version_struct = F.struct(
        "reading_id", "reading_value", "quality_code", "received_at"
    )
    previous_versions = versions.select(
        (F.col("position") + 1).alias("position"), version_struct.alias("old")
    )
    return (
        join_aggregates(versions, start_positions, key_columns)
        .filter("position > start")
        .join(previous_versions, "position")
        .select(
            "table_name",
            "reading_id",
            *READING_KEY,
            (F.col("position") - F.col("start") + 1).alias("version_no"),
            F.col("old.reading_id").alias("replaced_id"),
            F.col("old.quality_code").alias("old_quality"),
            F.col("quality_code").alias("new_quality"),
            (F.col("reading_value") - F.col("old.reading_value")).alias("value_change"),
            seconds_between("old.received_at", "received_at").alias("delay_seconds"),
        )
    )


def review_sample(
    spark: SparkSession,
    source: str,
    size: int = 50,
    seed: int = 0,
    standard_datum: str = defaults.STANDARD_DATUM,
) -> DataFrame:
    """Randomly sample ``size`` readings from each category of bad readings for manual review.

    Sampling takes the lowest hashes of seed and ID, so row order and duplicates do not affect it.
    Spark keeps only ``size`` rows per category in each task before the final ranking.
    """
    tables = Tables(spark, source)
    readings_by_case = {
        case: tables[spec]
        .filter(is_bad)
        .withColumnRenamed(spec.id_column, "reading_id")
        for spec, conditions in build_bad_reading_conditions(standard_datum).items()
        for case, is_bad in conditions.items()
    }
    key_columns = ["reading_id", *READING_KEY]
    readings = (
        union_with_label(readings_by_case, "case_name")
        .select("case_name", *key_columns)
        .distinct()
    )
    case_sizes = readings.groupBy("case_name").agg(F.count("*").alias("case_size"))
    sample_window = Window.partitionBy("case_name").orderBy(
        F.xxhash64(F.lit(seed), "reading_id"), "reading_id"
    )
    return (
        readings.withColumn("sample_no", F.row_number().over(sample_window))
        .filter(F.col("sample_no") <= size)
        .join(case_sizes, "case_name")
        .select("case_name", "sample_no", "case_size", *key_columns)
    )


def _union_readings(tables: Tables) -> DataFrame:
    return union_with_label(
        {
            spec.name: tables[spec].select(
                F.col(spec.id_column).alias("reading_id"),
                *READING_KEY,
                F.col(spec.measure).alias("reading_value"),
                "quality_code",
                "received_at",
            )
            for spec in READINGS
        }
    )
