"""Helpers for training, persisting and scoring MLlib linear models.

Examples have a ``features`` array and a ``label``. Linear models are fitted from per-partition
aggregates, so training takes only a few passes regardless of the number of examples.
"""

import logging
from collections.abc import Iterable

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.sources.folders import publishing

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200
_L2_REGULARIZATION = 1e-4


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble features into an array, imputing nulls with 0, which must be neutral for each."""
    return F.array(
        *[F.coalesce(value.cast("double"), F.lit(0.0)) for value in features]
    )


def clip(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so outliers cannot dominate a fit. Null becomes 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )


def fit_median_regression(examples: DataFrame, noise: float) -> Transformer:
    """Approximate median regression: fit least squares, then refit downweighting large residuals.

    Residuals below ``noise`` are weighted equally. Returns a constant model if all labels are
    equal, or one that predicts 0 if there are no examples.
    """
    train_df = _prepare_training_data(examples)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return _constant_model(min_label or 0.0)
    regression = GeneralizedLinearRegression(
        featuresCol="vector", regParam=_L2_REGULARIZATION
    )
    initial_predictions = regression.fit(train_df).transform(train_df)
    weight = 1 / F.greatest(F.abs(F.col("label") - F.col("prediction")), F.lit(noise))
    weighted_df = initial_predictions.select("vector", "label", weight.alias("weight"))
    return regression.setWeightCol("weight").fit(weighted_df)


def fit_classifier(examples: DataFrame) -> Transformer:
    """Fit a logistic regression to a boolean label.

    If either class is missing, returns a constant model predicting the Laplace-smoothed base rate.
    """
    train_df = _prepare_training_data(examples)
    count, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return _constant_model((positives + 1) / (count + 2))
    regression = LogisticRegression(
        featuresCol="vector", regParam=_L2_REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    model = regression.fit(train_df)
    warn_if_not_converged("logistic regression", model.summary.totalIterations)
    return model


def warn_if_not_converged(method: str, iterations: int) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if iterations >= MAX_ITERATIONS:
        logger.warning("%s did not converge in %d iterations", method, iterations)


def save_and_reload_model(
    spark: SparkSession, model: Transformer, folder: str, name: str
) -> Transformer:
    """Save a model, overwriting any with the same name, and return the reloaded copy."""
    with publishing(spark, folder) as staging_dir:
        model.save(f"{staging_dir}/{name}")
    return load(spark, folder, name)


def load(spark: SparkSession, folder: str, name: str) -> Transformer:
    """Load a saved model of any type."""
    return DefaultParamsReader.loadParamsInstance(f"{folder}/{name}", spark)


def score(model: Transformer, examples: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. For a classifier, this is the positive-class probability."""
    scored = model.transform(with_feature_vector(examples))
    if isinstance(model, LogisticRegressionModel):
        return scored.withColumn("prediction", vector_to_array(F.col("probability"))[1])
    return scored


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Add a ``vector`` column containing ``features`` as an MLlib vector."""
    return examples.withColumn("vector", array_to_vector(F.col("features")))


def _prepare_training_data(examples: DataFrame) -> DataFrame:
    return with_feature_vector(
        examples.select("features", F.col("label").cast("double"))
    )


def _constant_model(value: float) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, double({value!r}) AS prediction FROM __THIS__"
    )
