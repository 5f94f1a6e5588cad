"""Drill down from per-order counts to the individual pairs of orders and log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import AFTER, BEFORE, log_timeline, order_timeline
from dispatchlens.functions.time import (
    MINUTE,
    TimeWindow,
    interval_to_units,
    since_epoch,
)
from dispatchlens.operators.interval import interval_join
from dispatchlens.operators.joins import equi_join
from dispatchlens.sources.tables import Tables

DRILLDOWN_WINDOW = TimeWindow.covering([BEFORE, AFTER])


def polls_near_orders(
    spark: SparkSession, data_dir: str, window: TimeWindow = DRILLDOWN_WINDOW
) -> DataFrame:
    """Join each order to its device's polls in ``window`` (by default, three minutes either side)."""
    tables = Tables(spark, data_dir)
    polls = log_timeline(tables.polls.drop("received_time"))
    offset = interval_to_units(F.col("offset"), MINUTE)
    return interval_join(order_timeline(tables.orders), polls, window).select(
        "order_id", "seq", offset.alias("offset_minutes"), "status_code", "error_code"
    )


def join_orders_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to all status rows of their device; an unmatched order appears once."""
    tables = Tables(spark, data_dir)
    orders = tables.orders.withColumn(
        "ordered", since_epoch(F.col("order_creation_time"))
    )
    statuses = tables.statuses.select(
        "seq",
        "device_id",
        "status",
        since_epoch(F.col("creation_time")).alias("logged"),
    )
    joined = equi_join(orders, statuses, "device_id", how="left")
    offset = interval_to_units(F.col("logged") - F.col("ordered"))
    return joined.select(
        "order_id", "device_id", "seq", "status", offset.alias("offset_seconds")
    )
