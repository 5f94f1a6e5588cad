"""Point-in-time device connectivity status for each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    ANALYSIS_WINDOWS,
    UNKNOWN,
    log_timeline,
    order_timeline,
    build_outage_timeline,
    with_latest_status,
)
from dispatchlens.functions.columns import fill_nulls_with_label
from dispatchlens.functions.time import duration, interval_to_seconds, time_offset
from dispatchlens.operators.asof import asof_join
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Boundary, Probe
from dispatchlens.operators.runs import add_state_change_time
from dispatchlens.operators.sweep import MaxBefore, Previous, SumBefore
from dispatchlens.operators.timeline import Timeline
from dispatchlens.plans.reports.layout import STATUS, STATUS_TIME
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def latest_connectivity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device's latest status at or before each order, with its timestamp."""
    tables = Tables(spark, data_dir)
    return with_latest_status(order_timeline(tables.orders), tables.statuses).select(
        "order_id",
        F.col("status_time").alias(STATUS_TIME),
        F.col("status").alias(STATUS),
    )


def status_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device's status as of each order, when it began and when it was last logged."""
    tables = Tables(spark, data_dir)
    statuses = add_state_change_time(log_timeline(tables.statuses), "status")
    return asof_join(order_timeline(tables.orders), statuses).select(
        "order_id",
        fill_nulls_with_label(F.col("event.status"), UNKNOWN).alias("status"),
        F.col("event.changed_at").alias("status_since"),
        F.col("event.creation_time").alias("last_logged_time"),
    )


def orders_dispatched_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders dispatched during an outage, with the outage's start, end and order count."""
    tables = Tables(spark, data_dir)
    order_time = F.col("order_creation_time")
    outage_end = F.col("offline_until")
    outages = build_outage_timeline(log_timeline(tables.statuses))
    joined = asof_join(order_timeline(tables.orders), outages, into="outage")
    is_during_outage = F.col("outage").isNotNull() & (
        outage_end.isNull() | (order_time < outage_end)
    )
    offline_orders = (
        joined.select("*", "outage.*").where(is_during_outage).drop("outage")
    )
    offline_orders = materialize(offline_orders, "offline-orders")
    outage_keys = ["device_id", "offline_since"]
    return lookup_join(
        offline_orders, offline_orders.groupBy(*outage_keys).count(), outage_keys
    ).select(
        "order_id",
        *outage_keys,
        outage_end,
        "next_status",
        time_offset(outage_end, order_time).alias("wait_seconds"),
        F.col("count").alias("orders_in_outage"),
    )


def order_offline_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the device's downtime in seconds for each report window of an order.

    Taking the difference in cumulative downtime between the window's end and start avoids a
    range join between orders and overlapping outages.
    """
    tables = Tables(spark, data_dir)
    probe = Probe(
        order_timeline(tables.orders),
        build_outage_timeline(log_timeline(tables.statuses)),
    )
    outage_start = F.col("offline_since")
    outage_end = F.col("offline_until")
    closed_outage_seconds = SumBefore(interval_to_seconds(outage_end - outage_start))
    counted_until = Previous(F.coalesce(outage_end, outage_start))
    is_open = Previous(outage_end.isNull())

    def cumulative_downtime(offset: float) -> Column:
        # The sum includes all of the latest outage, or none if it is open; adjust to the boundary.
        boundary = Boundary(offset)
        boundary_time = F.col("order_creation_time") + duration(offset)
        correction = interval_to_seconds(
            boundary_time - probe.read(counted_until, boundary)
        )
        is_ongoing = probe.read(is_open, boundary) | (correction < 0)
        return probe.read(closed_outage_seconds, boundary) + F.when(
            is_ongoing, correction
        ).otherwise(0)

    columns = {
        f"offline_{w.name}": (
            cumulative_downtime(w.end) - cumulative_downtime(w.start)
        ).cast("double")
        for w in ANALYSIS_WINDOWS
    }
    return probe.attach(columns).select("order_id", *columns)


def order_status_known_at_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the status known to the server at dispatch with the final status for each order.

    A row is effective from its creation time in the ``final`` view, and from the later of its
    creation and received times in the ``known`` view. Both views pick the latest effective row by
    event time, not by arrival time.
    """
    tables = Tables(spark, data_dir)
    views = ("known", "final")
    known_from = F.when(
        F.col("view") == "known", F.greatest("creation_time", "received_time")
    )
    statuses = log_timeline(tables.statuses).placed()
    statuses_by_view = statuses.rows.withColumn(
        "view", F.explode(F.lit(list(views)))
    ).withColumn("effective_time", F.coalesce(known_from, "creation_time"))
    effective_timeline = Timeline(
        statuses_by_view, "device_id", "effective_time", "seq"
    )
    probe = Probe(order_timeline(tables.orders), effective_timeline)
    recency_key = F.struct("creation_time", F.bitwise_not("seq"), "status")
    columns = {}
    for view in views:
        latest = probe.read(MaxBefore(F.when(F.col("view") == view, recency_key)))
        columns[f"{view}_status"] = fill_nulls_with_label(latest["status"], UNKNOWN)
        columns[f"{view}_time"] = latest["creation_time"]
    columns["differs"] = columns["known_status"] != columns["final_status"]
    return probe.attach(columns).select("order_id", *columns)
