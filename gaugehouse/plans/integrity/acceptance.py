"""Acceptance checks and the published data profile for a load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import to_timestamp_ntz
from gaugehouse.functions.scalars import is_true
from gaugehouse.functions.situation import SITUATIONS
from gaugehouse.operators.frames import merge_metrics, union_with_label, unpivot
from gaugehouse.operators.report import (
    REPORT_VIEW,
    build_situation_report,
    build_wide_report,
)
from gaugehouse.operators.versions import has_key
from gaugehouse.sources.schemas import (
    DIMENSIONS,
    RAINFALL,
    READINGS,
    TIMESTAMP_TYPE,
    WAREHOUSE,
    WATER_LEVEL,
    ReadingSpec,
)
from gaugehouse.sources.tables import Tables

SUSPECT_CODE = "S"
# A load must contain each kind of bad data so that the logic that handles it is exercised.
BAD_DATA_CASES = ("null_rain", "suspect_rain", "foreign_datum", "incomplete_hours")


def acceptance_suite(
    spark: SparkSession,
    source: str,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
    standard_datum: str = defaults.STANDARD_DATUM,
) -> DataFrame:
    """Run all acceptance checks on a load expected to cover the period ``[start, end)``.

    No table may be empty, the report must have one row per level and no duplicate keys, each kind
    of bad data must occur, and the readings must start and end at the period's first and last slot.
    """
    count_checks = {
        f"rows_{spec.name}": F.col(f"rows_{spec.name}") > 0 for spec in WAREHOUSE
    }
    count_checks["rows_report"] = F.col("rows_report") == F.col(
        f"rows_{WATER_LEVEL.name}"
    )
    count_checks["duplicate_keys"] = F.col("duplicate_keys") == 0
    count_checks |= {case: F.col(case) > 0 for case in BAD_DATA_CASES}
    expected_times = {}
    for spec in READINGS:
        expected_times |= {
            f"{spec.kind}_first": start,
            f"{spec.kind}_last": end - spec.cadence,
        }

    checks = {
        name: _build_check_columns(passed, count=F.col(name))
        for name, passed in count_checks.items()
    }
    for name, expected in expected_times.items():
        checks[name] = _build_check_columns(
            F.col(name) == to_timestamp_ntz(expected), time=F.col(name)
        )
    return unpivot(
        compute_load_metrics(Tables(spark, source), standard_datum),
        "check_name",
        checks,
    )


def dataset_profile(
    spark: SparkSession, source: str, data_label: str = defaults.DATA_LABEL
) -> DataFrame:
    """Profile a load's row counts, completeness, duplicate keys, situations, origin and period."""
    tables = Tables(spark, source)
    metric_columns = {
        "rainfall_rows": f"rows_{RAINFALL.name}",
        "level_rows": f"rows_{WATER_LEVEL.name}",
        "report_rows": "rows_report",
    }
    for name in ("complete_hours", "incomplete_hours", "duplicate_keys", *SITUATIONS):
        metric_columns[name] = name
    provenance = {
        "data_label": F.lit(data_label),
        "period_start": F.least("rain_first", "level_first"),
        "period_end": F.greatest("rain_last", "level_last"),
    }
    metrics = merge_metrics(
        [*_compute_reading_metrics(tables), _compute_report_metrics(tables)]
    )
    rows = {
        name: {"metric_value": F.col(column), **provenance}
        for name, column in metric_columns.items()
    }
    return unpivot(metrics, "metric", rows)


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the six dimension tables, the two fact tables and the report."""
    tables = Tables(spark, source)
    dfs_by_name = {spec.name: tables[spec] for spec in WAREHOUSE}
    dfs_by_name[REPORT_VIEW] = build_situation_report(tables)
    counts = {
        name: df.agg(F.count("*").alias("row_count"))
        for name, df in dfs_by_name.items()
    }
    return union_with_label(counts, "object_name")


def observation_period(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest and latest observation time of each reading table."""
    tables = Tables(spark, source)
    time_bounds = [
        F.min("observed_at").alias("min_time"),
        F.max("observed_at").alias("max_time"),
    ]
    return union_with_label(
        {spec.name: tables[spec].agg(*time_bounds) for spec in READINGS}
    )


def quality_cases(
    spark: SparkSession, source: str, standard_datum: str = defaults.STANDARD_DATUM
) -> DataFrame:
    """Report whether each kind of bad data occurs in a load, along with its earliest example."""
    tables = Tables(spark, source)
    cases = {
        case: tables[spec].filter(condition)
        for spec, conditions in build_bad_reading_conditions(standard_datum).items()
        for case, condition in conditions.items()
    }
    incomplete_hours = build_wide_report(tables).filter("NOT is_complete")
    cases["incomplete_hours"] = incomplete_hours.withColumnRenamed(
        "report_hour", "observed_at"
    )
    earliest_example = F.min(F.struct(~has_key(), "observed_at", "station_id")).alias(
        "example"
    )
    examples = union_with_label(
        {case: df.agg(earliest_example) for case, df in cases.items()}, "case_name"
    )
    is_present = F.col("example").isNotNull().alias("present")
    return examples.select(
        "case_name", is_present, "example.station_id", "example.observed_at"
    )


def build_bad_reading_conditions(
    standard_datum: str,
) -> dict[ReadingSpec, dict[str, Column]]:
    """Map each reading table to its bad data cases and their filter conditions."""
    return {
        RAINFALL: {
            "null_rain": F.col("rainfall_mm").isNull(),
            "suspect_rain": F.col("quality_code") == SUSPECT_CODE,
        },
        WATER_LEVEL: {"foreign_datum": F.col("vertical_datum") != standard_datum},
    }


def compute_load_metrics(
    tables: Tables, standard_datum: str = defaults.STANDARD_DATUM
) -> DataFrame:
    """Return all metrics for a load as a single row."""
    dimension_counts = [
        tables[spec].agg(F.count("*").alias(f"rows_{spec.name}")) for spec in DIMENSIONS
    ]
    reading_metrics = _compute_reading_metrics(tables, standard_datum)
    return merge_metrics(
        [*dimension_counts, *reading_metrics, _compute_report_metrics(tables)]
    )


def _compute_reading_metrics(
    tables: Tables, standard_datum: str = defaults.STANDARD_DATUM
) -> list[DataFrame]:
    return [
        tables[spec].agg(
            F.count("*").alias(f"rows_{spec.name}"),
            F.min("observed_at").alias(f"{spec.kind}_first"),
            F.max("observed_at").alias(f"{spec.kind}_last"),
            *[F.count_if(condition).alias(case) for case, condition in cases.items()],
        )
        for spec, cases in build_bad_reading_conditions(standard_datum).items()
    ]


def _compute_report_metrics(tables: Tables) -> DataFrame:
    """Compute report totals and the duplicate key count in one pass by aggregating per key first."""
    counts = {
        "rows_report": F.count("*"),
        "complete_hours": F.count_if(F.col("is_complete")),
        "incomplete_hours": F.count_if(~F.col("is_complete")),
        **{
            label: F.count_if(F.col("water_situation") == label) for label in SITUATIONS
        },
    }
    return (
        build_situation_report(tables)
        .groupBy("station_code", "report_hour")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .agg(
            F.count_if(F.col("rows_report") > 1).alias("duplicate_keys"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        )
        .withColumn(
            "labels_seen",
            sum((F.col(label) > 0).cast("bigint") for label in SITUATIONS),
        )
    )


def _build_check_columns(
    passed: Column, count: Column | None = None, time: Column | None = None
) -> dict[str, Column]:
    return {
        "count_value": F.lit(count).cast("bigint"),
        "time_value": F.lit(time).cast(TIMESTAMP_TYPE),
        "passed": is_true(passed),
    }
