"""Infer from polls alone whether a device was offline, for devices that log no status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import OFFLINE, ONLINE, UNKNOWN
from dispatchlens.functions.time import timestamp_literal
from dispatchlens.models.additive import (
    fit_classifier,
    encode_predictors,
    with_probability,
)
from dispatchlens.models.features import (
    LAST_HOUR,
    RECENT,
    SOON,
    TRAINING_CUTOFF,
    failure_rate_bucket,
    log_bucket,
    build_order_features,
)
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def build_status_examples(
    orders: DataFrame, polls: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Build a ``logged_status`` label and features per order with a device and time.

    Features use polls from both before and after the order.
    """
    no_response_flags = [
        F.col(f"{side}_silence").eqNullSafe(F.col(f"{side}_poll"))
        for side in ("since", "until")
    ]
    features = {
        "between_polls": log_bucket(F.col("since_poll") + F.col("until_poll"), 2),
        "between_successes": log_bucket(
            F.col("since_success") + F.col("until_success"), 2
        ),
        "since_success": log_bucket("since_success"),
        "until_success": log_bucket("until_success"),
        "nearest_were_silent": F.concat_ws("/", *no_response_flags),
        "hour_silences": log_bucket("silence_last_hour"),
        **{
            f"{w.name}_failures": failure_rate_bucket(w)
            for w in (RECENT, SOON, LAST_HOUR)
        },
    }
    label = F.when(F.col("status").isin(ONLINE, OFFLINE), F.col("status")).otherwise(
        UNKNOWN
    )
    return build_order_features(orders, polls, statuses).select(
        "order_id",
        "order_creation_time",
        label.alias("logged_status"),
        encode_predictors(features),
    )


def infer_missing_status(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the probability that the device was offline when each order was created.

    ``role`` is ``infer`` for an unknown status, otherwise ``train`` or ``test`` (held out).
    """
    tables = Tables(spark, data_dir)
    role = (
        F.when(F.col("logged_status") == UNKNOWN, "infer")
        .when(F.col("order_creation_time") < timestamp_literal(cutoff), "train")
        .otherwise("test")
    )
    examples = build_status_examples(tables.orders, tables.polls, tables.statuses)
    examples = materialize(examples.withColumn("role", role), "status-examples")
    train_df = examples.where(F.col("role") == "train")
    model = fit_classifier(train_df, F.col("logged_status") == OFFLINE)
    return with_probability(model, examples, "offline_probability").select(
        "order_id", "logged_status", "role", "offline_probability"
    )
