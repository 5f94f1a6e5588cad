"""Detect orders whose connectivity features are anomalous for their device.

Each feature is standardized against the device's other orders, with shrinkage toward the fleet so
that devices with few orders still have a baseline. The score is the Mahalanobis norm of the result,
so correlated features are not double-counted and deviations from the usual correlation weigh more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import OFFLINE
from dispatchlens.functions.time import DAY, MINUTE
from dispatchlens.models.features import LAST_HOUR, RECENT, SOON, build_order_features
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.sweep import SumBefore, Sweep
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

# Weight of the fleet-wide prior, as an equivalent number of the device's own orders.
FLEET_WEIGHT = 5
# Added to each variance, so that nearly collinear features cannot amplify small differences.
RIDGE = 0.1


def build_anomaly_features(
    orders: DataFrame, polls: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the id, device and ``traits`` feature struct of each order with a device and time."""

    def log_gap(seconds_col: str) -> Column:
        # Clip the gap: up to one poll interval is normal, and a day or more just means inactive.
        return F.log(F.greatest(F.least(seconds_col, F.lit(DAY)), F.lit(MINUTE)))

    features = {
        "gap_before": log_gap("since_poll"),
        "gap_after": log_gap("until_poll"),
        "logged_offline": (F.col("status") == OFFLINE).cast("double"),
    }
    for name, window in (
        ("before", RECENT),
        ("after", SOON),
        ("in_last_hour", LAST_HOUR),
    ):
        poll_count = F.col(f"poll_{window.name}")
        features[f"polls_{name}"] = F.log1p(poll_count)
        features[f"failures_{name}"] = F.col(f"failure_{window.name}") / (
            poll_count + 1
        )
    features_df = build_order_features(orders, polls, statuses)
    fields = [col.alias(name) for name, col in features.items()]
    return features_df.select(
        "order_id", "device_id", F.struct(*fields).alias("traits")
    )


def rank_anomalies(features_df: DataFrame) -> DataFrame:
    """Score and rank ``build_anomaly_features`` rows, naming each row's most extreme feature."""
    feature_names = features_df.schema["traits"].dataType.names
    z_scores = materialize(_standardize(features_df, feature_names), "standard-traits")
    whitened = [
        sum(float(weight) * F.col(name) for weight, name in zip(row, feature_names))
        for row in _whitening_matrix(z_scores, feature_names)
    ]
    top_feature = F.array_max(
        F.array(
            *[
                F.struct(F.abs(name), F.lit(name).alias("name"))
                for name in feature_names
            ]
        )
    )
    scored = z_scores.select(
        "order_id",
        "device_id",
        F.sqrt(sum(component**2 for component in whitened)).alias("score"),
        top_feature["name"].alias("standout_trait"),
    )
    by_score = Sweep.over_all(
        scored.withColumn("order", -F.col("score")), ["order", "order_id"]
    )
    ranked = by_score.fold(higher=SumBefore(F.lit(1))).rows
    return ranked.select((F.col("higher") + 1).alias("rank"), *scored.columns)


def _standardize(features_df: DataFrame, feature_names: list[str]) -> DataFrame:
    powers = {
        f"{name}_{p}": F.col("traits")[name] ** p
        for name in feature_names
        for p in (1, 2)
    }
    fleet_moments = features_df.agg(
        *[F.avg(col).alias(key) for key, col in powers.items()]
    ).first()
    device_totals = features_df.groupBy("device_id").agg(
        F.count("*").alias("orders"),
        *[F.sum(col).alias(key) for key, col in powers.items()],
    )

    def leave_one_out_mean(key: str) -> Column:
        total = F.col(key) - powers[key] + FLEET_WEIGHT * (fleet_moments[key] or 0.0)
        return total / (F.col("orders") - 1 + FLEET_WEIGHT)

    def z_score(name: str) -> Column:
        mean = leave_one_out_mean(f"{name}_1")
        variance = F.greatest(leave_one_out_mean(f"{name}_2") - mean**2, F.lit(1e-9))
        return ((F.col("traits")[name] - mean) / F.sqrt(variance)).alias(name)

    joined = lookup_join(features_df, device_totals, ["device_id"])
    return joined.select("order_id", "device_id", *map(z_score, feature_names))


def _whitening_matrix(z_scores: DataFrame, columns: list[str]) -> np.ndarray:
    """Return a matrix that decorrelates the standardized features."""
    moment_exprs = [f"coalesce(avg({a} * {b}), 0)" for a in columns for b in columns]
    moments = np.reshape(
        z_scores.selectExpr(*moment_exprs).first(), (len(columns), len(columns))
    )
    return np.linalg.inv(np.linalg.cholesky(moments + RIDGE * np.eye(len(columns))))


def unusual_order_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders with a device and time by per-device anomaly score, highest first."""
    tables = Tables(spark, data_dir)
    features_df = build_anomaly_features(tables.orders, tables.polls, tables.statuses)
    return rank_anomalies(materialize(features_df, "order-traits"))
