"""Simulate rerouting orders from silent devices to a backup device in the same area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    AFTER,
    BEFORE,
    OFFLINE,
    get_device_areas,
    log_timeline,
    order_timeline,
    poll_failed,
)
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import MICROSECOND, duration, period_start
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.stabbing import aggregate_covering_intervals
from dispatchlens.operators.sweep import MaxBefore, NextTime, Previous
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def order_failover_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order sent to a silent device, with its best backup and pickup flags for both.

    A contact is a successful poll, and a device is silent after three minutes without one.
    ``candidates`` counts the area's devices that are neither silent nor logged offline. The backup
    is the candidate with the latest contact, with ties broken by lowest device ID.
    """
    tables = Tables(spark, data_dir)
    contacts = log_timeline(tables.polls).placed().where(~poll_failed()).times()
    areas = get_device_areas(tables.devices)

    probe = Probe(order_timeline(tables.orders).placed(), contacts)
    count_before, count_after = probe.totals(F.lit(1), [BEFORE, AFTER]).values()
    silent_orders = probe.attach(
        {"is_silent": count_before == 0, "own_pickup": count_after > 0}
    ).where("is_silent")
    silent_orders = materialize(
        lookup_join(silent_orders, areas, ["device_id"], "left"), "silent-orders"
    )

    candidate_intervals = _build_candidate_intervals(
        _filter_recent_contacts(silent_orders, contacts.rows, areas), tables.statuses
    )
    orders = Timeline(silent_orders, "area_id", "order_creation_time", "order_id")
    rerouted = aggregate_covering_intervals(
        orders, candidate_intervals, "until", "merit"
    ).withColumns(
        {
            "candidates": F.col("spans"),
            "backup_device_id": F.bitwise_not("highest.low_id"),
        }
    )
    rerouted = materialize(rerouted, "rerouted-orders")
    probe = Probe(
        Timeline(rerouted, "backup_device_id", orders.time, orders.seq), contacts
    )
    is_picked_up = probe.totals(F.lit(1), [AFTER])[AFTER.name] > 0
    return probe.attach(
        {"backup_pickup": F.when(F.col("candidates") > 0, is_picked_up)}
    ).select(
        "order_id", "candidates", "backup_device_id", "own_pickup", "backup_pickup"
    )


def _filter_recent_contacts(
    orders: DataFrame, contacts: DataFrame, areas: DataFrame
) -> DataFrame:
    """Keep contacts in the same time bucket as an order in their area, or in the bucket before."""
    bucket_width = -BEFORE.start
    period = F.col("period")
    order_periods = (
        orders.select(
            "area_id", period_start("order_creation_time", bucket_width).alias("period")
        )
        .withColumn(
            "period", F.explode(F.array(period, period - duration(bucket_width)))
        )
        .distinct()
    )
    area_contacts = lookup_join(contacts, areas, ["device_id"])
    area_contacts = area_contacts.withColumn(
        "period", period_start("creation_time", bucket_width)
    )
    return lookup_join(
        area_contacts, order_periods, ["area_id", "period"], "left_semi"
    ).drop("period")


def _build_candidate_intervals(contacts: DataFrame, statuses: DataFrame) -> Timeline:
    """Build intervals, keyed by area, in which a device is a candidate with constant ``merit``."""
    event_time = F.col("creation_time")
    # Invert seq so that, on timestamp ties, the status row with the lowest seq sorts last and wins.
    status_events = (
        log_timeline(statuses)
        .placed()
        .rows.select(
            "device_id",
            event_time,
            F.bitwise_not("seq").alias("seq"),
            F.col("status").eqNullSafe(OFFLINE).alias("is_offline"),
        )
    )
    events = materialize(stack([contacts, status_events]), "contacts-and-statuses")
    current_contact = F.when(F.isnotnull("area_id"), F.struct(event_time, "area_id"))
    sweep = log_timeline(events).sweep()
    events_with_state = sweep.fold(
        earlier_contact=MaxBefore(current_contact),
        was_offline=Previous(F.col("is_offline")),
        next_time=NextTime(event_time),
    ).rows
    latest_contact = F.coalesce(current_contact, "earlier_contact")
    silent_from = latest_contact["creation_time"] + duration(MICROSECOND - BEFORE.start)
    intervals = events_with_state.where(
        latest_contact.isNotNull()
        & ~F.coalesce("is_offline", "was_offline", F.lit(False))
    )
    intervals = intervals.select(
        latest_contact["area_id"].alias("area_id"),
        event_time,
        F.least("next_time", silent_from).alias("until"),
        F.struct(silent_from, F.bitwise_not("device_id").alias("low_id")).alias(
            "merit"
        ),
    )
    intervals = materialize(
        intervals.where(event_time < F.col("until")), "reachable-spans"
    )
    return Timeline(intervals, "area_id", "creation_time")
