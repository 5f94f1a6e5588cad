"""Detect correlated disconnects among devices in the same network area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import AFTER, OFFLINE, get_device_areas, order_timeline
from dispatchlens.functions.time import MINUTE, period_start
from dispatchlens.operators.components import connected_components
from dispatchlens.operators.joins import lookup_join, multi_left_join
from dispatchlens.operators.overlap import build_overlap_graph
from dispatchlens.operators.probe import JUST_BEFORE, Boundary, Probe
from dispatchlens.operators.runs import sessionize
from dispatchlens.operators.sweep import SumBefore
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize


def _offline_events_by_area(tables: Tables) -> DataFrame:
    offline_events = tables.statuses.where(F.col("status") == OFFLINE)
    return lookup_join(
        offline_events, get_device_areas(tables.devices), ["device_id"]
    ).select("area_id", "device_id", "creation_time", "seq")


def area_outage_incidents(
    spark: SparkSession, data_dir: str, gap: float = 30
) -> DataFrame:
    """Sessionize disconnects by area and return the incidents that affect multiple devices.

    Consecutive disconnects in an incident are at most ``gap`` seconds apart. ``orders`` counts the
    orders for the affected devices from the first disconnect to three minutes after the last.
    """
    tables = Tables(spark, data_dir)
    disconnects = Timeline(
        _offline_events_by_area(tables), "area_id", "creation_time", "seq"
    )
    incident_keys = ["area_id", "incident_start"]
    incident_devices = materialize(
        sessionize(disconnects, gap)
        .groupBy("area_id", F.col("session_start").alias("incident_start"), "device_id")
        .agg(F.max("creation_time").alias("last_drop")),
        "dropped-devices",
    )
    incidents = (
        incident_devices.groupBy(*incident_keys)
        .agg(F.max("last_drop").alias("incident_end"), F.count("*").alias("devices"))
        .where(F.col("devices") > 1)
    )
    affected_devices = Timeline(incident_devices, "device_id", "incident_start")
    affected_devices = affected_devices.derive(
        lookup_join(incident_devices, incidents, incident_keys)
    )
    probe = Probe(affected_devices, order_timeline(tables.orders))
    order_count = probe.total_between(
        SumBefore(F.lit(1)), JUST_BEFORE, Boundary(AFTER.end, column="incident_end")
    )
    return (
        probe.attach({"orders": order_count})
        .groupBy(*incidents.columns)
        .agg(F.sum("orders").alias("orders"))
    )


def shared_uplink_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that probably share an uplink.

    Two devices in an area are linked if both disconnected in two or more of the same clock minutes.
    Each group is a connected component, identified by its lowest device id.
    """
    tables = Tables(spark, data_dir)
    disconnects = _offline_events_by_area(tables).withColumn(
        "minute", period_start("creation_time", MINUTE)
    )
    graph = build_overlap_graph(
        disconnects, scope="area_id", member="device_id", item="minute"
    )
    groups = connected_components(graph.edges).toDF("device_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    device_metrics = [
        lookup_join(groups, group_sizes, ["group_id"]),
        graph.degrees.toDF("device_id", "links"),
    ]
    return multi_left_join(
        get_device_areas(tables.devices), device_metrics, "device_id"
    ).select(
        "device_id",
        F.coalesce("group_id", "device_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
