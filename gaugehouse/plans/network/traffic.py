"""Approximate message traffic statistics using fixed-size sketches instead of per-station counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.readings import get_stations_in_lookup, filter_usable
from gaugehouse.operators.versions import has_key
from gaugehouse.sources.schemas import PROVINCE, QUALITY_FLAG, RAINFALL
from gaugehouse.sources.tables import Tables, publish_table
from gaugehouse.sources.workspace import new_work_folder

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# This many counters keep each sender's count error below 0.1% of the day's rows.
MAX_TRACKED_SENDERS = 3000


def approx_reporting_stations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct stations reporting rain per province and day, with subtotals.

    One HyperLogLog sketch per province and day is stored in ``reporting_sketches``. Unlike
    distinct counts, sketches are mergeable, so subtotals do not require rescanning the readings.
    """
    tables = Tables(spark, source)
    usable_rain = filter_usable(
        tables[RAINFALL].filter(has_key()), tables[QUALITY_FLAG]
    )
    sketches = (
        join_dimension(
            usable_rain.filter("rainfall_mm > 0"),
            get_stations_in_lookup(tables, PROVINCE),
        )
        .groupBy("province_code", F.col("observed_at").cast("date").alias("rain_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg("station_id", DISTINCT_SKETCH_BITS).alias("stations"),
        )
    )
    stored_sketches = publish_table(
        sketches, target or new_work_folder(spark, "sketches"), "reporting_sketches"
    )
    return merge_sketches(stored_sketches)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored sketches into a cube over province and day."""
    return (
        sketches.cube("province_code", "rain_date")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "station_estimate"
            ),
        )
        .select(
            F.coalesce("province_code", F.lit("all")).alias("area"),
            F.coalesce(F.col("rain_date").cast("string"), F.lit("all")).alias(
                "period_name"
            ),
            "reading_count",
            "station_estimate",
        )
    )


def approx_heavy_senders(
    spark: SparkSession, source: str, min_share: float = 0.015
) -> DataFrame:
    """Find the stations that sent about ``min_share`` or more of a day's rain messages."""
    k = F.lit(int(2 / min_share))
    top_senders = F.call_function(
        "approx_top_k", F.col("station_id"), k, F.lit(MAX_TRACKED_SENDERS)
    )
    return (
        Tables(spark, source)[RAINFALL]
        .filter(has_key())
        .groupBy(F.col("observed_at").cast("date").alias("observed_date"))
        .agg(F.count("*").alias("day_rows"), top_senders.alias("senders"))
        .select("*", F.inline("senders").alias("station_id", "row_estimate"))
        .filter(F.col("row_estimate") >= min_share * F.col("day_rows"))
        .select("observed_date", "station_id", "day_rows", "row_estimate")
    )
