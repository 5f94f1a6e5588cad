"""Predict the duration of an outage at the moment a device goes offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    log_timeline,
    build_outage_timeline,
    with_device_attributes,
)
from dispatchlens.functions.time import HOUR, timestamp_literal, time_offset
from dispatchlens.models.additive import fit_regressor, encode_predictors
from dispatchlens.models.features import (
    DEVICE_ATTRIBUTES,
    RECENT,
    TRAINING_CUTOFF,
    failure_rate_bucket,
    log_bucket,
    poll_features,
)
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.sweep import Previous, SumBefore
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def build_outage_examples(
    statuses: DataFrame, polls: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build each outage's ``actual_seconds`` label and its features as of the outage start.

    A device's earlier outages have all ended by then, so their durations leak no future data.
    """
    outages = build_outage_timeline(log_timeline(statuses))
    start = F.col("offline_since")
    end = F.col("offline_until")
    outage_seconds = time_offset(end, start)
    history = outages.sweep().fold(
        last_length=Previous(outage_seconds),
        last_return=Previous(end),
        earlier_outages=SumBefore(F.lit(1)),
        earlier_magnitudes=SumBefore(
            log_bucket(F.least(outage_seconds, F.lit(HOUR)), 2)
        ),
    )
    probe = Probe(outages.derive(history.rows), log_timeline(polls))
    features_df = probe.attach(poll_features(probe, start, [RECENT]))
    features = {
        "time_online": log_bucket(time_offset(start, F.col("last_return"))),
        "last_length": log_bucket("last_length"),
        "usual_length": F.floor(F.try_divide("earlier_magnitudes", "earlier_outages")),
        "since_poll": log_bucket("since_poll"),
        "recent_failures": failure_rate_bucket(RECENT),
        **{name: F.col(name) for name in DEVICE_ATTRIBUTES},
    }
    return with_device_attributes(features_df, devices, *DEVICE_ATTRIBUTES).select(
        "device_id",
        start,
        end,
        outage_seconds.alias("actual_seconds"),
        encode_predictors(features),
    )


def outage_duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on outages that ended before ``cutoff`` and score those starting at or after it."""
    tables = Tables(spark, data_dir)
    examples = build_outage_examples(tables.statuses, tables.polls, tables.devices)
    examples = materialize(examples, "outage-examples")
    train_df = examples.where(F.col("offline_until") < timestamp_literal(cutoff))
    model = fit_regressor(train_df, F.log1p("actual_seconds"))
    return model.transform(
        examples.where(F.col("offline_since") >= timestamp_literal(cutoff))
    ).select(
        "device_id",
        "offline_since",
        "actual_seconds",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_seconds"),
    )
