"""Cluster devices by their rates of each type of poll failure."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import failure_conditions
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

SHARE_COLUMNS = ("no_response_share", "client_error_share", "server_error_share")
SEED = 7


def device_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Return each device's failure rates, k-means ``segment`` and distance to its centroid."""
    polls = Tables(spark, data_dir).polls.where(F.col("device_id").isNotNull())
    failure_rates = [
        (F.count_if(condition) / F.count("*")).alias(f"{kind}_share")
        for kind, condition in failure_conditions().items()
    ]
    features_df = materialize(
        polls.groupBy("device_id").agg(*failure_rates), "trouble-shares"
    )
    clustered = _assign_segments(features_df, segments)
    centroids = clustered.groupBy("segment").agg(
        *[F.avg(n).alias(f"mean_{n}") for n in SHARE_COLUMNS]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "device_id", *SHARE_COLUMNS, "segment", distance.alias("distance")
    )


def _assign_segments(features_df: DataFrame, num_segments: int) -> DataFrame:
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    vectors = features_df.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=SEED, maxIter=100, tol=1e-4
    )
    return kmeans.fit(vectors).transform(vectors)
