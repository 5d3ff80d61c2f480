"""Classifier for suspect water levels, trained on manually flagged readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import HOUR, floor_time, to_timestamp_ntz
from gaugehouse.models import learning
from gaugehouse.models.learning import clip
from gaugehouse.operators.joins import join_aggregates
from gaugehouse.operators.report import STATION_HOUR_KEY
from gaugehouse.operators.runs import station_time_window
from gaugehouse.sources.schemas import READING_KEY, WATER_LEVEL
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize, new_work_folder

SUSPECT_CODE = "S"
VERIFIED_CODE = "V"
PROVISIONAL_CODE = "P"
# Row offsets of the reported hours that a level is compared with, relative to its own hour.
NEIGHBOUR_OFFSETS = {"two_before": -2, "before": -1, "after": 1, "two_after": 2}


def suspect_level_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Train a suspect-vs-verified classifier and score the levels from ``cutoff`` onwards.

    Provisional levels are scored too. Quality codes are used only as labels: the features measure
    how far a level deviates from the surrounding hours.
    """
    quality_code = F.col("quality_code")
    id_columns = ["water_level_id", *READING_KEY]
    levels_df = (
        Tables(spark, source)[WATER_LEVEL]
        .filter(quality_code.isin(SUSPECT_CODE, VERIFIED_CODE, PROVISIONAL_CODE))
        .select(*id_columns, F.col("water_level_m_msl").alias("level"), quality_code)
        .dropna()
        .distinct()
        .withColumn("report_hour", floor_time("observed_at", HOUR))
    )
    is_before_cutoff = F.col("observed_at") < to_timestamp_ntz(cutoff)
    examples_df = join_aggregates(
        levels_df, _compute_neighbour_levels(levels_df), STATION_HOUR_KEY
    ).select(
        *id_columns,
        F.when(quality_code != PROVISIONAL_CODE, quality_code == SUSPECT_CODE).alias(
            "label"
        ),
        learning.feature_array(_deviation_features()).alias("features"),
    )
    examples_df = materialize(examples_df, "examples")
    train_df = examples_df.filter(is_before_cutoff & F.col("label").isNotNull())
    model = learning.fit_classifier(train_df)
    model = learning.save_and_reload_model(
        spark, model, target or new_work_folder(spark, "models"), "suspect_levels"
    )
    return learning.score(model, examples_df.filter(~is_before_cutoff)).select(
        *id_columns,
        F.col("label").alias("is_suspect"),
        F.col("prediction").alias("suspect_probability"),
    )


def _compute_neighbour_levels(levels_df: DataFrame) -> DataFrame:
    """Return the trimmed mean level of each station-hour and of its neighbouring hours."""
    level = F.col("level")
    count = F.count("*")
    trimmed_mean = (F.sum(level) - F.min(level) - F.max(level)).cast("double") / (
        count - 2
    )
    typical_level = F.when(count > 2, trimmed_mean).otherwise(
        F.sum(level).cast("double") / count
    )
    hour_window = station_time_window("report_hour")
    return (
        levels_df.groupBy(*STATION_HOUR_KEY)
        .agg(typical_level.alias("typical"))
        .withColumns(
            {
                name: F.lead("typical", offset).over(hour_window)
                for name, offset in NEIGHBOUR_OFFSETS.items()
            }
        )
    )


def _deviation_features() -> list[Column]:
    """Return absolute deviations in metres, clipped and log-scaled so outliers don't dominate."""
    level = F.col("level").cast("double")
    two_before, before, after, two_after = map(F.col, NEIGHBOUR_OFFSETS)
    distance_outside_range = F.greatest(
        level - F.greatest(before, after), F.least(before, after) - level, F.lit(0)
    )
    deviations = [
        distance_outside_range,
        level - (before + after) / 2,
        level - (4 * (before + after) - two_before - two_after) / 6,
        F.least(F.abs(level - before), F.abs(level - after)),
        level - F.col("typical"),
        after - before,
        before - two_before,
        after - two_after,
    ]
    return [F.log1p(20 * clip(F.abs(deviation), 5.0)) for deviation in deviations]
