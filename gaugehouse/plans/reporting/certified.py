"""The three variants of the certified report, and the certified queries built on it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.situation import is_rain_complete
from gaugehouse.operators.frames import union_with_label
from gaugehouse.operators.report import (
    REPORT_VIEW,
    STATION_HOUR_KEY,
    build_audit_report,
    build_station_directory,
    roll_up_hourly_rain,
    build_situation_report,
)
from gaugehouse.session import map_concurrently
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.schemas import QUALITY_FLAG, RAINFALL, STATION
from gaugehouse.sources.tables import Tables, get_table_path
from gaugehouse.sources.workspace import materialize, new_work_folder

TOP_PROVINCE_COUNT = 10
_SUMMARY_DIMENSIONS = ("is_complete", "water_situation", "province_name_th")
_MEASURE_AGGREGATORS = {
    "station_hours": F.sum,
    "max_rainfall_1h_mm": F.max,
    "period_start": F.min,
    "period_end": F.max,
}


def hourly_situation(spark: SparkSession, source: str) -> DataFrame:
    """Report each water level with its hourly rain, channel capacity, situation and completeness.

    The result is also registered as the temporary view ``vw_hourly_situation``.
    """
    report = build_situation_report(Tables(spark, source))
    report.createOrReplaceTempView(REPORT_VIEW)
    return report


def hourly_situation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``hourly_situation`` report with each row's reading counts and matched rule."""
    return build_audit_report(Tables(spark, source))


def hourly_situation_started_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per level reading and rule started by that time, including expired rules."""
    return build_situation_report(Tables(spark, source), match="started")


def situation_distribution(
    spark: SparkSession, source: str, data_label: str | None = None
) -> DataFrame:
    """Count the complete station-hours in each water situation, most frequent first.

    If ``data_label`` is set, each row also includes that provenance label and the period covered.
    """
    return _compute_situation_distribution(
        _build_partial_aggregates(Tables(spark, source)), data_label
    )


def top_provinces_by_rain(
    spark: SparkSession,
    source: str,
    count: int = TOP_PROVINCE_COUNT,
    data_label: str | None = None,
) -> DataFrame:
    """List the provinces with the highest rain in a complete hour, breaking ties by name.

    If ``data_label`` is set, each row also includes that provenance label and the period covered.
    """
    return _rank_top_provinces(
        _build_partial_aggregates(Tables(spark, source)), data_label, count
    )


def completeness_summary(
    spark: SparkSession, source: str, data_label: str | None = None
) -> DataFrame:
    """Count the complete and the incomplete station-hours.

    If ``data_label`` is set, each row also includes that provenance label and the period covered.
    """
    return _compute_completeness(
        _build_partial_aggregates(Tables(spark, source)), data_label
    )


def certified_results_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    data_label: str = defaults.DATA_LABEL,
) -> DataFrame:
    """Publish the three certified results, each with its provenance label and period.

    They are computed in one pass over the report and replace the target's previous results
    together. Returns the stored rows as a single long-format DataFrame of items and values.
    """
    target = target or new_work_folder(spark, "certified")
    partials = _merge_partial_aggregates(
        _build_partial_aggregates(Tables(spark, source)), *_SUMMARY_DIMENSIONS
    )
    partials = materialize(partials, "tallies")
    results = {
        "situation_distribution": _compute_situation_distribution(partials, data_label),
        "top_provinces_by_rain": _rank_top_provinces(
            partials, data_label, TOP_PROVINCE_COUNT
        ),
        "completeness_summary": _compute_completeness(partials, data_label),
    }
    with publishing(spark, target) as staging_dir:
        map_concurrently(
            spark,
            lambda name: results[name].write.parquet(get_table_path(staging_dir, name)),
            results,
        )

    def read_as_items(name: str) -> DataFrame:
        stored_df = spark.read.schema(results[name].schema).parquet(
            get_table_path(target, name)
        )
        item_col, value_col, *provenance_cols = stored_df.columns
        return stored_df.select(
            F.col(item_col).cast("string").alias("item"),
            F.col(value_col).cast("decimal(38,2)").alias("item_value"),
            *provenance_cols,
        )

    return union_with_label(
        {name: read_as_items(name) for name in results}, "query_name"
    )


def hourly_rainfall(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate rain to station-hours under the quality policy, including hours with no level."""
    tables = Tables(spark, source)
    hourly_rain = roll_up_hourly_rain(tables[RAINFALL], tables[QUALITY_FLAG])
    is_complete = is_rain_complete(F.col("reading_count"), F.col("usable_count")).alias(
        "rain_complete"
    )
    return hourly_rain.select(
        *STATION_HOUR_KEY,
        "rainfall_1h_mm",
        "reading_count",
        "usable_count",
        is_complete,
    )


def station_directory(spark: SparkSession, source: str) -> DataFrame:
    """List the stations with the names of their basin, province and agency."""
    lookup_columns = [name for lookup in STATION.parents for name in lookup.columns]
    return build_station_directory(Tables(spark, source)).select(
        "station_id",
        "station_code",
        "station_name_th",
        *lookup_columns,
        "latitude",
        "longitude",
        "vertical_datum",
    )


def _build_partial_aggregates(tables: Tables) -> DataFrame:
    """Map each report row to a partial aggregate that can be merged in any number of steps."""
    return build_situation_report(tables).select(
        *_SUMMARY_DIMENSIONS,
        F.lit(1).alias("station_hours"),
        F.col("rainfall_1h_mm").alias("max_rainfall_1h_mm"),
        F.col("report_hour").alias("period_start"),
        F.col("report_hour").alias("period_end"),
    )


def _merge_partial_aggregates(partials: DataFrame, *group_cols: str) -> DataFrame:
    return partials.groupBy(*group_cols).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MEASURE_AGGREGATORS.items())
    )


def _summarize_by_item(
    partials: DataFrame, item_col: str, value_col: str, data_label: str | None
) -> DataFrame:
    """Aggregate by ``item_col``, whose low cardinality makes an unpartitioned window safe."""
    summary = _merge_partial_aggregates(partials, item_col)
    if data_label is None:
        return summary.select(item_col, value_col)
    global_window = Window.partitionBy()
    return summary.select(
        item_col,
        value_col,
        F.lit(data_label).alias("data_label"),
        F.min("period_start").over(global_window).alias("period_start"),
        F.max("period_end").over(global_window).alias("period_end"),
    )


def _compute_situation_distribution(
    partials: DataFrame, data_label: str | None
) -> DataFrame:
    counts = _summarize_by_item(
        partials.filter("is_complete"), "water_situation", "station_hours", data_label
    )
    return counts.orderBy(F.desc("station_hours"))


def _rank_top_provinces(
    partials: DataFrame, data_label: str | None, count: int
) -> DataFrame:
    complete_partials = partials.filter("is_complete")
    peaks = _summarize_by_item(
        complete_partials, "province_name_th", "max_rainfall_1h_mm", data_label
    )
    return peaks.orderBy(F.desc("max_rainfall_1h_mm"), "province_name_th").limit(count)


def _compute_completeness(partials: DataFrame, data_label: str | None) -> DataFrame:
    return _summarize_by_item(partials, "is_complete", "station_hours", data_label)
