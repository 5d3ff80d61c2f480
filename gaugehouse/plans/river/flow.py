"""Discharge distributions: flow duration curves and approximate quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import from_fixed_point, to_fixed_point
from gaugehouse.operators.joins import join_dimension
from gaugehouse.operators.quantiles import (
    contains_percentile,
    build_cumulative_histogram,
)
from gaugehouse.operators.readings import (
    good_levels,
    get_stations_in_lookup,
    filter_usable,
)
from gaugehouse.sources.schemas import BASIN, QUALITY_FLAG, WATER_LEVEL
from gaugehouse.sources.tables import Tables

EXCEEDANCE_PERCENTS = [5, 10, 25, 50, 75, 90, 95]
QUANTILE_PERCENTS = [5, 50, 95, 99]


def flow_duration_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the discharge each station equals or exceeds for fixed percentages of the time."""
    flows = good_levels(Tables(spark, source)).filter("discharge_cms >= 0")
    flows_by_station = flows.repartition("station_id")
    return (
        build_cumulative_histogram(
            flows_by_station, ["station_id"], "discharge_cms", descending=True
        )
        .withColumn("exceedance_percent", F.explode(F.lit(EXCEEDANCE_PERCENTS)))
        .filter(contains_percentile(F.col("exceedance_percent")))
        .select(
            "station_id",
            "exceedance_percent",
            "discharge_cms",
            F.col("group_size").alias("sample_count"),
        )
    )


def approx_discharge_quantiles(
    spark: SparkSession, source: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate each basin's discharge percentiles, per day and over the whole record.

    Each result is an observed value with a relative rank error of at most ``1 / accuracy``. Only
    small mergeable sketches are shuffled, not the readings.
    """
    tables = Tables(spark, source)
    flows = filter_usable(tables[WATER_LEVEL], tables[QUALITY_FLAG])
    flows = join_dimension(
        flows.dropna(subset=["observed_at", "discharge_cms"]),
        get_stations_in_lookup(tables, BASIN),
    )
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    scaled_discharge = to_fixed_point(F.col("discharge_cms"), 2)
    return (
        flows.withColumn("day", F.col("observed_at").cast("date"))
        .groupingSets([["basin_code", "day"], ["basin_code"]], "basin_code", "day")
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx(scaled_discharge, probabilities, accuracy).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("index", "found"))
        .select(
            "basin_code",
            F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("period_name"),
            F.lit(QUANTILE_PERCENTS)[F.col("index")].alias("quantile_percent"),
            "reading_count",
            from_fixed_point(F.col("found"), 2)
            .cast("decimal(10,2)")
            .alias("discharge_cms"),
        )
    )
