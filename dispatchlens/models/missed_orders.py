"""Predict, at dispatch, the risk that a device will not pick up an order within three minutes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import AFTER, with_device_attributes
from dispatchlens.functions.time import timestamp_literal, time_offset
from dispatchlens.models.additive import (
    fit_classifier,
    encode_predictors,
    with_probability,
)
from dispatchlens.models.features import (
    DEVICE_ATTRIBUTES,
    LAST_HOUR,
    RECENT,
    TRAINING_CUTOFF,
    failure_rate_bucket,
    log_bucket,
    build_order_features,
)
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize, scratch_path


def build_dispatch_examples(
    orders: DataFrame, polls: DataFrame, statuses: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build a ``missed`` label and point-in-time log features per order with a device and time."""
    features_df = build_order_features(orders, polls, statuses)
    order_time = F.col("order_creation_time")
    status_age_bucket = log_bucket(time_offset(order_time, F.col("status_time")))
    features = {
        "since_poll": log_bucket("since_poll", 2),
        "since_success": log_bucket("since_success", 2),
        "recent_polls": log_bucket("poll_recent", 2),
        "recent_failures": failure_rate_bucket(RECENT),
        "recent_silences": log_bucket("silence_recent", 2),
        "hour_polls": log_bucket("poll_last_hour"),
        "hour_failures": failure_rate_bucket(LAST_HOUR),
        "status": F.concat_ws("/", "status", status_age_bucket),
        **{name: F.col(name) for name in DEVICE_ATTRIBUTES},
    }
    is_missed = F.coalesce(F.col("until_success") > AFTER.end, F.lit(True))
    return with_device_attributes(features_df, devices, *DEVICE_ATTRIBUTES).select(
        "order_id", order_time, is_missed.alias("missed"), encode_predictors(features)
    )


def train_missed_order_model(examples: DataFrame, path: str) -> None:
    """Fit the model on the output of ``build_dispatch_examples`` and save it to ``path``."""
    fit_classifier(examples, F.col("missed")).save(path)


def score_orders(examples: DataFrame, path: str) -> DataFrame:
    """Add the miss probability as ``risk``, using the model saved at ``path``."""
    return with_probability(PipelineModel.load(path), examples, "risk")


def missed_order_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and return the predicted risk and label for the rest."""
    tables = Tables(spark, data_dir)
    examples = build_dispatch_examples(
        tables.orders, tables.polls, tables.statuses, tables.devices
    )
    examples = materialize(examples, "dispatch-examples")
    is_train = F.col("order_creation_time") < timestamp_literal(cutoff)
    path = scratch_path(spark, "model")
    train_missed_order_model(examples.where(is_train), path)
    return score_orders(examples.where(~is_train), path).select(
        "order_id", "missed", "risk"
    )
