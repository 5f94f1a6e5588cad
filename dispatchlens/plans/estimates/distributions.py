"""Single-pass estimates of the poll gap and error distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, poll_failed, with_device_attributes
from dispatchlens.functions.time import time_offset
from dispatchlens.operators.frequent import find_frequent_rows
from dispatchlens.sources.tables import Tables

GAP_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_poll_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the gap between device polls, per app version."""
    tables = Tables(spark, data_dir)
    deduplicated_polls = log_timeline(tables.polls).placed().sweep_instants().rows
    gaps = deduplicated_polls.where(F.col("previous_time").isNotNull()).select(
        "device_id",
        time_offset(F.col("creation_time"), F.col("previous_time")).alias("seconds"),
    )
    probabilities = [percent / 100 for percent in GAP_PERCENTILES]
    quantiles = F.percentile_approx("seconds", probabilities, QUANTILE_ACCURACY)
    return (
        with_device_attributes(gaps, tables.devices, "app_version")
        .groupBy("app_version")
        .agg(
            F.count("*").alias("gaps"),
            *[
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(GAP_PERCENTILES)
            ],
        )
    )


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate which (device, error code) pairs account for over ``share`` of all failed polls."""
    failures = Tables(spark, data_dir).polls.where(
        poll_failed() & F.col("device_id").isNotNull()
    )
    heavy_hitters = find_frequent_rows(
        failures.select("device_id", "error_code"), share, error=share / 4
    )
    return heavy_hitters.withColumnRenamed("estimate", "estimated_polls")
