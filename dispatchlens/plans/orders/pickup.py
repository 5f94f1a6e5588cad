"""Order pickup metrics. An order is picked up by its device's next successful poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    AFTER,
    OFFLINE,
    log_timeline,
    order_timeline,
    poll_failed,
    status_columns,
    status_timeline,
    with_device_attributes,
)
from dispatchlens.functions.time import time_offset
from dispatchlens.operators.probe import JUST_BEFORE, Boundary, Probe
from dispatchlens.operators.ranking import exact_percentiles, top_n_per_group
from dispatchlens.operators.sweep import SumAfter
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def with_pickup(
    orders: Timeline, polls: DataFrame, statuses: DataFrame | None = None
) -> Timeline:
    """Add ``last_success_time`` and ``pickup_time`` from the previous and next successful polls.

    If ``statuses`` is given, also add the latest ``status`` and ``status_time`` in the same pass.
    """
    probe = Probe(orders, log_timeline(polls).where(~poll_failed()))
    columns = dict(zip(("last_success_time", "pickup_time"), probe.nearest_times()))
    if statuses is not None:
        columns |= status_columns(probe.state_in(status_timeline(statuses)))
    return orders.derive(probe.attach(columns))


def is_missed() -> Column:
    """Return a predicate matching orders that were not picked up within three minutes."""
    is_on_time = AFTER.holds(F.col("pickup_time"), F.col("order_creation_time"))
    return ~F.coalesce(is_on_time, F.lit(False))


def _pickup_seconds() -> Column:
    return time_offset(F.col("pickup_time"), F.col("order_creation_time")).alias(
        "pickup_seconds"
    )


def _order_date() -> Column:
    return F.col("order_creation_time").cast("date").alias("order_date")


def order_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's pickup delay and the number of failed polls during that delay."""
    tables = Tables(spark, data_dir)
    orders = with_pickup(order_timeline(tables.orders), tables.polls)
    probe = Probe(orders, log_timeline(tables.polls).where(poll_failed()))
    failures_after = SumAfter(F.lit(1))
    pickup_boundary = Boundary(inclusive=False, column="pickup_time")
    failed_poll_count = probe.read(failures_after, JUST_BEFORE) - probe.read(
        failures_after, pickup_boundary
    )
    return probe.attach({"failed_polls": failed_poll_count}).select(
        "order_id",
        "last_success_time",
        "pickup_time",
        _pickup_seconds(),
        "failed_polls",
    )


def worst_devices_daily(
    spark: SparkSession, data_dir: str, devices: int = 10
) -> DataFrame:
    """Rank devices by missed orders per date and keep the top ``devices`` for support follow-up."""
    tables = Tables(spark, data_dir)
    device_counts = (
        with_pickup(order_timeline(tables.orders).placed(), tables.polls)
        .rows.groupBy(_order_date(), "device_id")
        .agg(
            F.count_if(is_missed()).alias("missed_orders"), F.count("*").alias("orders")
        )
        .where(F.col("missed_orders") > 0)
    )
    sort_order = [F.desc("missed_orders"), F.asc("orders"), F.asc("device_id")]
    return top_n_per_group(device_counts, ["order_date"], sort_order, devices).select(
        "order_date", "position", "device_id", "missed_orders", "orders"
    )


def pickup_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pickup delay percentiles per order date and network provider."""
    tables = Tables(spark, data_dir)
    orders = with_pickup(order_timeline(tables.orders).placed(), tables.polls).rows
    delays = with_device_attributes(orders, tables.devices, "provider").select(
        "order_id", _order_date(), "provider", _pickup_seconds()
    )
    group_columns = ["order_date", "provider"]
    percentile_levels = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(
        materialize(delays, "pickup-delays"),
        group_columns,
        "pickup_seconds",
        "order_id",
        percentile_levels,
    )
    return percentiles.select(
        *group_columns,
        F.col("rows").alias("orders"),
        (F.col("rows") - F.col("values")).alias("never_picked_up"),
        *percentile_levels,
    )


def dispatch_health_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed and offline orders by network provider and device model, with all subtotals."""
    tables = Tables(spark, data_dir)
    # Pre-aggregate to one row per device to avoid a distinct count in the cube.
    device_counts = (
        with_pickup(
            order_timeline(tables.orders).placed(), tables.polls, tables.statuses
        )
        .rows.groupBy("device_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_missed()).alias("missed_orders"),
            F.count_if(F.col("status") == OFFLINE).alias("offline_orders"),
        )
    )
    grains = F.lit(["provider_model", "provider", "model", "total"])
    return (
        with_device_attributes(device_counts, tables.devices, "provider", "model")
        .cube("provider", "model")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.count("*").alias("devices"),
            *[
                F.sum(name).alias(name)
                for name in ("orders", "missed_orders", "offline_orders")
            ],
        )
        .fillna("ALL", ["provider", "model"])
        .select(
            "grain",
            "provider",
            "model",
            "orders",
            "devices",
            "missed_orders",
            "offline_orders",
            (F.col("missed_orders") / F.col("orders")).alias("missed_share"),
        )
    )
