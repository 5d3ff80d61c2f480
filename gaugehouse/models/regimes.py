"""Clustering of stations by the periodicity of their water levels."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import epoch_hour
from gaugehouse.models import learning
from gaugehouse.operators.readings import good_levels
from gaugehouse.operators.runs import station_time_window
from gaugehouse.session import map_concurrently
from gaugehouse.sources.tables import Tables, publish_table
from gaugehouse.sources.workspace import materialize, new_work_folder

# Lags in hours that capture persistence, half and full tidal cycles, and daily dam releases.
AGREEMENT_LAGS = {f"agree_{hours}": hours for hours in (1, 6, 12, 24)}
NUM_RESTARTS = 4


def station_regime_clusters(
    spark: SparkSession, source: str, target: str | None = None, clusters: int = 4
) -> DataFrame:
    """Separate tidal, dam-fed and rain-fed rivers with k-means and publish the cluster means.

    Each feature is how often a station's level moves in the same direction as at a given lag.
    """
    rates_df = materialize(rhythm_shares(good_levels(Tables(spark, source))), "rhythms")
    features_df = rates_df.withColumn("features", F.array(*AGREEMENT_LAGS))
    if rates_df.isEmpty():
        clustered_df = features_df.withColumn("cluster_no", F.lit(0))
    else:
        clustered_df = learning.score(
            _fit_best_kmeans(features_df, clusters), features_df
        )
    means_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("station_count"),
        *[F.avg(name).alias(name) for name in AGREEMENT_LAGS],
    )
    publish_table(means_df, target or new_work_folder(spark, "models"), "regime_means")
    return clustered_df.select("station_id", *AGREEMENT_LAGS, "cluster_no")


def rhythm_shares(levels_df: DataFrame) -> DataFrame:
    """Return each station's direction agreement rate per lag, dropping stations with a null rate."""

    def lag_by_hours(value: Column, hours: int) -> Column:
        return F.max(value).over(
            station_time_window("hour").rangeBetween(-hours, -hours)
        )

    level = F.col("water_level_m_msl")
    direction = F.col("direction")
    agreements = {
        name: direction == lag_by_hours(direction, lag)
        for name, lag in AGREEMENT_LAGS.items()
    }
    return (
        levels_df.withColumn("hour", epoch_hour("observed_at"))
        .withColumn("direction", F.signum(level - lag_by_hours(level, 1)))
        .withColumns(agreements)
        .groupBy("station_id")
        .agg(*[F.avg(F.col(name).cast("int")).alias(name) for name in AGREEMENT_LAGS])
        .dropna()
    )


def _fit_best_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts, as one run can hit a poor local optimum."""
    vectors_df = learning.with_feature_vector(features_df)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            featuresCol="vector", predictionCol="cluster_no", k=clusters, seed=seed
        )
        # The default block solver fails when there are fewer distinct points than clusters.
        return (
            kmeans.setSolver("row").setMaxIter(learning.MAX_ITERATIONS).fit(vectors_df)
        )

    models = map_concurrently(features_df.sparkSession, fit, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    learning.warn_if_not_converged("k-means", best_model.summary.numIter)
    return best_model
