"""Per-device aggregates over the full log history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import OFFLINE, poll_failed
from dispatchlens.operators.joins import equi_join, multi_left_join
from dispatchlens.operators.pivot import count_by_category
from dispatchlens.sources.tables import Tables


def polls_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per device, including duplicates."""
    polls = Tables(spark, data_dir).polls
    return count_by_category(polls, [], "device_id", "polls", keep_nulls=False)


def polls_per_device_and_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's polls by status code (excluding nulls) and error code (including nulls)."""
    polls = Tables(spark, data_dir).polls.where(F.col("device_id").isNotNull())
    codes = F.create_map(
        F.lit("status_code"),
        F.col("status_code").cast("string"),
        F.lit("error_code"),
        "error_code",
    )
    return (
        count_by_category(
            polls, ["device_id", "status_code"], "error_code", "n", keep_nulls=True
        )
        .select("device_id", F.explode(codes).alias("breakdown", "code"), "n")
        .where(F.col("code").isNotNull() | (F.col("breakdown") == "error_code"))
        .groupBy("device_id", "breakdown", "code")
        .agg(F.sum("n").alias("polls"))
    )


def device_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, failed polls and disconnects for each registered device.

    A metric is null if the device has no rows in its source table.
    """
    tables = Tables(spark, data_dir)
    device_metrics = [
        tables.orders.groupBy("device_id").agg(F.count("*").alias("orders")),
        tables.polls.groupBy("device_id").agg(
            F.count_if(poll_failed()).alias("failed_polls"),
            F.max("creation_time").alias("last_poll_time"),
        ),
        tables.statuses.groupBy("device_id").agg(
            F.count_if(F.col("status") == OFFLINE).alias("offline_rows")
        ),
    ]
    devices = tables.devices.select("device_id", "provider", "model").distinct()
    return multi_left_join(devices, device_metrics, "device_id")


def statuses_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inner, left, right and full outer joins of the status log and device registry.

    The first three are subsets of the full outer join, so all four are derived from a single join.
    """
    tables = Tables(spark, data_dir)
    present = F.lit(True)
    statuses = tables.statuses.drop("received_time").withColumn("present", present)
    devices = tables.devices.select(
        "device_id", "provider", "status", "creation_time", present.alias("present")
    )
    in_left = F.col("present_x")
    in_right = F.col("present_y")
    join_filters = {
        "inner": in_left & in_right,
        "left": in_left,
        "right": in_right,
        "outer": present,
    }
    join_types = F.array_compact(
        F.array(*[F.when(condition, how) for how, condition in join_filters.items()])
    )
    return equi_join(statuses, devices, "device_id", how="outer").select(
        F.explode(join_types).alias("join_type"),
        "device_id",
        "seq",
        "creation_time_x",
        "status_x",
        "provider",
        "status_y",
        "creation_time_y",
    )
