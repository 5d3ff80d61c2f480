"""Forecast the three-hour-ahead water level and the flood risk from recent levels and rainfall.

Each model is shared by all stations, so features are level changes rather than absolute levels.
To avoid leakage, features use only past data and training excludes outcomes from the cutoff on.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import defaults
from gaugehouse.functions.clock import HOUR, epoch_hour, to_timestamp_ntz
from gaugehouse.models import learning
from gaugehouse.models.learning import clip
from gaugehouse.operators.joins import hint_shuffle_join
from gaugehouse.operators.readings import (
    good_levels,
    aggregate_valid_rain_by_hour,
    combine_levels_and_rain,
)
from gaugehouse.operators.rules import resolve_rule_overlaps, is_effective_at
from gaugehouse.operators.runs import station_time_window
from gaugehouse.operators.versions import last_per_key
from gaugehouse.session import run_concurrently
from gaugehouse.sizing import sized_to_input
from gaugehouse.sources.folders import Folder
from gaugehouse.sources.schemas import STATION_RULE
from gaugehouse.sources.tables import Tables
from gaugehouse.sources.workspace import materialize, new_work_folder

FORECAST_MODEL = "level_forecast"
RISK_MODEL = "over_bank_risk"
FORECAST_HOURS = 3
RISK_HOURS = 6
FLOOD_HOURS = 2
# Lag pairs, in hours, for level-change features: recent changes; the three-hour change starting
# one tidal cycle, one day and two cycles ago; and the net change over a tidal cycle and a day.
LEVEL_CHANGE_LAGS = (
    (0, 1),
    (1, 2),
    (2, 3),
    (3, 6),
    (9, 12),
    (21, 24),
    (22, 25),
    (0, 12),
    (0, 24),
)
RAIN_LAG_HOURS = (1, 2, 3, 4)
# Values beyond these limits are assumed to be sensor faults and are clipped.
MAX_CHANGE_M = 2.0
MAX_MARGIN_M = 5.0
MAX_RAIN_MM = 60.0
LEVEL_NOISE_M = 0.05


def level_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Train a three-hour-ahead level model and score the holdout period starting at ``cutoff``."""
    hourly_df = _build_hourly_context(Tables(spark, source))
    model = _train_forecast_model(
        hourly_df, cutoff, target or new_work_folder(spark, "models")
    )
    return learning.score(
        model, _holdout_split(_build_forecast_examples(hourly_df), cutoff)
    ).select(
        "station_id",
        "issued_at",
        F.col("level").alias("current_level"),
        "actual_level",
        _forecast_level(),
    )


@sized_to_input
def over_bank_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = defaults.CUTOFF,
) -> DataFrame:
    """Train a classifier for an in-bank river overtopping in at least two of the next six hours.

    Returns predicted probabilities and actual outcomes for the holdout starting at ``cutoff``.
    """
    hourly_df = _build_hourly_context(Tables(spark, source), with_bank=True)
    model = _train_risk_model(
        hourly_df, cutoff, target or new_work_folder(spark, "models")
    )
    return learning.score(
        model, _holdout_split(_build_risk_examples(hourly_df), cutoff)
    ).select(
        "station_id", "issued_at", F.col("label").alias("flooded"), _flood_probability()
    )


@sized_to_input
def river_outlook(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast the water level and flood risk from each station's latest valid reading.

    Loads both models from ``target``; a missing model is first trained on the full history. The
    risk is null if the river is already above its bank level or has no bank level defined.
    """
    tables = Tables(spark, source)
    model_dir = Folder(spark, target or new_work_folder(spark, "models"))
    hourly_df = _build_hourly_context(tables, with_bank=True)

    def load_or_train(name: str, train_fn: Callable) -> Transformer:
        if model_dir.has(name):
            return learning.load(spark, model_dir.path, name)
        return train_fn(hourly_df, datetime.max, model_dir.path)

    forecast_model, risk_model = run_concurrently(
        spark,
        lambda: load_or_train(FORECAST_MODEL, _train_forecast_model),
        lambda: load_or_train(RISK_MODEL, _train_risk_model),
    )
    latest_df = materialize(
        last_per_key(hourly_df, ["station_id"], ["issued_at"]), "newest-hours"
    )
    forecast_df = learning.score(
        forecast_model, _build_forecast_examples(latest_df)
    ).select(
        "station_id",
        "issued_at",
        F.col("level").alias("current_level"),
        _forecast_level(),
    )
    risk_df = learning.score(risk_model, _build_risk_examples(latest_df)).select(
        "station_id", _flood_probability()
    )
    return forecast_df.join(risk_df, "station_id", "left")


def _train_forecast_model(
    hours: DataFrame, cutoff: datetime, target: str
) -> Transformer:
    train_df = _training_split(_build_forecast_examples(hours), cutoff, FORECAST_HOURS)
    model = learning.fit_median_regression(train_df, LEVEL_NOISE_M)
    return learning.save_and_reload_model(
        hours.sparkSession, model, target, FORECAST_MODEL
    )


def _train_risk_model(hours: DataFrame, cutoff: datetime, target: str) -> Transformer:
    train_df = _training_split(_build_risk_examples(hours), cutoff, RISK_HOURS)
    model = learning.fit_classifier(train_df)
    return learning.save_and_reload_model(hours.sparkSession, model, target, RISK_MODEL)


def _build_forecast_examples(hours: DataFrame) -> DataFrame:
    """Add features and label each hour with its future level change, or null if unknown."""
    actual = F.element_at("coming", FORECAST_HOURS)
    label = F.when(actual.isNotNull(), clip(actual - F.col("level"), MAX_CHANGE_M))
    features = learning.feature_array(_lag_features())
    return hours.withColumns(
        {"actual_level": actual, "label": label, "features": features}
    )


def _build_risk_examples(hours: DataFrame) -> DataFrame:
    """Add features and label each in-bank hour by whether a flood followed, or null if unknown."""
    bank_level = F.col("bank_level_m_msl")
    has_full_horizon = F.size(F.array_compact("coming")) == RISK_HOURS
    hours_over_bank = F.size(F.filter("coming", lambda level: level > bank_level))
    return hours.filter(F.col("level") <= bank_level).withColumns(
        {
            "label": F.when(has_full_horizon, hours_over_bank >= FLOOD_HOURS),
            "features": learning.feature_array(_risk_features()),
        }
    )


def _with_bank_level(hours: DataFrame, tables: Tables) -> DataFrame:
    """Join the bank level in effect at each hour.

    Each station has one row per hour, so the join key is not skewed and needs no salting.
    """
    periods = resolve_rule_overlaps(tables[STATION_RULE]).withColumnRenamed(
        "station_id", "ruled"
    )
    join_condition = (F.col("station_id") == F.col("ruled")) & is_effective_at(
        "issued_at"
    )
    joined = hours.join(hint_shuffle_join(periods), join_condition, "left")
    return joined.select(*hours.columns, "bank_level_m_msl")


def _build_hourly_context(tables: Tables, with_bank: bool = False) -> DataFrame:
    """Add lagged levels, lagged rainfall and future levels (``coming``) to each valid reading.

    The bank level is joined while the data is still partitioned by station, and the result is
    materialized so that model fitting does not repeat the join.
    """
    series = combine_levels_and_rain(
        good_levels(tables), aggregate_valid_rain_by_hour(tables)
    )

    def value_at_offset(value: Column, hours: int) -> Column:
        return F.max(value).over(station_time_window("hour").rangeBetween(hours, hours))

    level, rain = F.col("level"), F.col("rain")
    level_lags = sorted({lag for lag_pair in LEVEL_CHANGE_LAGS for lag in lag_pair})
    context_cols = {
        **{
            f"level_{lag}h_ago": value_at_offset(level, -lag).cast("double")
            for lag in level_lags
        },
        **{f"rain_{lag}h_ago": value_at_offset(rain, -lag) for lag in RAIN_LAG_HOURS},
        "coming": F.array(
            *[value_at_offset(level, step + 1) for step in range(RISK_HOURS)]
        ),
    }
    hourly_df = (
        series.withColumn("hour", epoch_hour("report_hour"))
        .withColumns(context_cols)
        .filter(level.isNotNull())
        .select(
            "station_id",
            F.col("report_hour").alias("issued_at"),
            "level",
            *context_cols,
        )
    )
    if with_bank:
        hourly_df = _with_bank_level(hourly_df, tables)
    return materialize(hourly_df, "hours-in-context")


def _lag_features() -> list[Column]:
    """Build lag features, excluding the current hour's rainfall because it is not yet known.

    Rivers fall more steadily than they rise, so the latest decreases are separate features.
    """
    return [
        *[_level_change(*lag_pair) for lag_pair in LEVEL_CHANGE_LAGS],
        *[
            F.least(_level_change(*lag_pair), F.lit(0.0))
            for lag_pair in LEVEL_CHANGE_LAGS[:2]
        ],
        *[clip(F.col(f"rain_{lag}h_ago"), MAX_RAIN_MM) for lag in RAIN_LAG_HOURS],
    ]


def _risk_features() -> list[Column]:
    """Extend the lag features with the bank margin: now, versus the last rise, and at the peak."""
    bank_level = F.col("bank_level_m_msl")
    margin = (bank_level - F.col("level")).cast("double") + LEVEL_NOISE_M
    recent_peak = F.greatest(
        *[_lagged_level(start_lag) for _, start_lag in LEVEL_CHANGE_LAGS]
    )
    return [
        *_lag_features(),
        F.log(margin),
        clip(margin, MAX_MARGIN_M),
        clip(_level_change(0, 1) / margin, 1.0),
        clip(recent_peak - bank_level, MAX_CHANGE_M),
    ]


def _level_change(end_lag: int, start_lag: int) -> Column:
    return clip(_lagged_level(end_lag) - _lagged_level(start_lag), MAX_CHANGE_M)


def _lagged_level(hours: int) -> Column:
    return F.col(f"level_{hours}h_ago")


def _training_split(
    examples: DataFrame, cutoff: datetime, horizon_hours: int
) -> DataFrame:
    ends_before_cutoff = F.col("issued_at") < to_timestamp_ntz(
        cutoff - horizon_hours * HOUR
    )
    return examples.filter(ends_before_cutoff & F.col("label").isNotNull())


def _holdout_split(examples: DataFrame, cutoff: datetime) -> DataFrame:
    return examples.filter(
        (F.col("issued_at") >= to_timestamp_ntz(cutoff)) & F.col("label").isNotNull()
    )


def _forecast_level() -> Column:
    return (F.col("level") + F.col("prediction")).alias("forecast_level")


def _flood_probability() -> Column:
    return F.col("prediction").alias("flood_probability")
