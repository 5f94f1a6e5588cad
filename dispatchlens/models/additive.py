"""Additive models over categorical predictors, fitted with MLlib.

Every predictor is categorical or bucketed, so its effect need not be monotonic. Feature hashing
needs no pass over the data and handles categories unseen in training. The loss is convex, so the
fitted model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 4_096
REG_PARAM = 0.001
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def encode_predictors(features: Mapping[str, Column]) -> Column:
    """Build the ``predictors`` input column: an array with one ``name=value`` term per feature."""
    terms = [
        F.concat_ws("=", F.lit(name), col.cast("string"))
        for name, col in features.items()
    ]
    return F.array(*terms).alias("predictors")


def fit_classifier(df: DataFrame, label: Column) -> PipelineModel:
    """Fit a logistic regression of a boolean label on the ``predictors`` column."""
    return _fit(LogisticRegression(family="binomial"), df, label)


def fit_regressor(df: DataFrame, label: Column) -> PipelineModel:
    """Fit a linear regression with Huber loss, which is robust to long-tailed labels."""
    return _fit(LinearRegression(loss="huber"), df, label)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    return model.transform(df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )


def _fit(estimator: Estimator, df: DataFrame, label: Column) -> PipelineModel:
    estimator.setParams(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=TOLERANCE, standardization=False
    )
    hashing_tf = HashingTF(
        inputCol="predictors", outputCol="features", numFeatures=HASH_BUCKETS
    )
    train_df = df.select("predictors", label.cast("double").alias("label"))
    if train_df.isEmpty():
        warnings.warn(
            "nothing to learn from, so all predictions are alike; try a later cutoff"
        )
    # Laplace smoothing: two pseudo-observations keep the fit finite on single-class or empty data.
    prior_df = df.sparkSession.range(2, numPartitions=1).select(F.array(), "id")
    return Pipeline(stages=[hashing_tf, estimator]).fit(train_df.union(prior_df))
