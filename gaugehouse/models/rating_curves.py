"""Rating curves: the power law that converts a station's water depth to discharge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.aggregates import has_multiple_values
from gaugehouse.operators.readings import good_levels
from gaugehouse.operators.rules import resolve_rule_overlaps, join_rules
from gaugehouse.sources.schemas import STATION_RULE
from gaugehouse.sources.tables import Tables, publish_table
from gaugehouse.sources.workspace import materialize, new_work_folder

MIN_POINTS = 24


def rating_curve_fit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Fit ``ln(discharge) = log_scale + exponent * ln(depth)`` per station and publish the curves.

    Least squares needs only means and covariances, so all stations are fitted in one aggregation.
    """
    curves_df = _fit_curves(_with_depth(Tables(spark, source)), min_points)
    published_df = publish_table(
        curves_df, target or new_work_folder(spark, "models"), "rating_curves"
    )
    return published_df.drop("shallowest_m", "deepest_m")


def discharge_gap_fill(
    spark: SparkSession, source: str, min_r_squared: float = 0.9
) -> DataFrame:
    """Impute null or negative discharge for valid levels at stations whose curve fits well.

    An estimate is flagged as extrapolated if its depth is outside the range used to fit the curve.
    """
    levels_df = materialize(_with_depth(Tables(spark, source)), "depths")
    curves_df = _fit_curves(levels_df, MIN_POINTS).filter(
        F.col("r_squared") >= min_r_squared
    )
    depth = F.col("depth_m")
    return (
        levels_df.filter("discharge_cms IS NULL OR discharge_cms < 0")
        .join(curves_df, "station_id")
        .select(
            "station_id",
            "observed_at",
            "water_level_id",
            depth,
            F.exp(F.col("log_scale") + F.col("exponent") * F.log(depth)).alias(
                "estimated_cms"
            ),
            (~depth.between(F.col("shallowest_m"), F.col("deepest_m"))).alias(
                "is_extrapolated"
            ),
        )
    )


def _with_depth(tables: Tables) -> DataFrame:
    """Return the valid levels above the riverbed, with a ``depth_m`` column added."""
    levels_df = good_levels(tables)
    depth = (F.col("water_level_m_msl") - F.col("riverbed_level_m_msl")).alias(
        "depth_m"
    )
    with_rules_df = join_rules(levels_df, resolve_rule_overlaps(tables[STATION_RULE]))
    return with_rules_df.select(*levels_df.columns, depth).filter("depth_m > 0")


def _fit_curves(levels_df: DataFrame, min_points: int) -> DataFrame:
    x, y = F.col("log_depth"), F.col("log_discharge")
    slope = F.when(
        has_multiple_values(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    r_squared = F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y))
    return (
        levels_df.filter("discharge_cms > 0")
        .withColumns(
            {"log_depth": F.log("depth_m"), "log_discharge": F.log("discharge_cms")}
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("point_count"),
            (F.avg(y) - slope * F.avg(x)).alias("log_scale"),
            slope.alias("exponent"),
            F.when(has_multiple_values(y), r_squared).alias("r_squared"),
            F.min("depth_m").alias("shallowest_m"),
            F.max("depth_m").alias("deepest_m"),
        )
        .filter(F.col("point_count") >= min_points)
        .filter("shallowest_m < deepest_m")
    )
