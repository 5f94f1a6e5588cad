"""Shared domain definitions: orders, logs, failed polls, outages and report windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import fill_nulls_with_label
from dispatchlens.functions.time import HOUR, MINUTE, TimeWindow
from dispatchlens.operators.asof import asof_join
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.runs import build_state_intervals
from dispatchlens.operators.timeline import Timeline

# Statuses logged by devices, plus labels for missing values and polls without an error.
ONLINE = "ONLINE"
OFFLINE = "OFFLINE"
UNKNOWN = "UNKNOWN"
WITHOUT_ERR = "WITHOUT_ERR"

# Time windows around an order, named to match the report's column headers.
BEFORE = TimeWindow("3minbefore", -3 * MINUTE, 0)
AFTER = TimeWindow("3minafter", 0, 3 * MINUTE)
HOUR_BEFORE = TimeWindow("OneHourBefore", -HOUR, 0)
REPORT_WINDOWS = (BEFORE, AFTER, HOUR_BEFORE)
REPORT_COVERING_WINDOW = TimeWindow.covering(REPORT_WINDOWS)

# The same windows, named to match the analysis columns.
ANALYSIS_WINDOWS = (
    TimeWindow("3min_before", BEFORE.start, BEFORE.end),
    TimeWindow("3min_after", AFTER.start, AFTER.end),
    TimeWindow("hour_before", HOUR_BEFORE.start, HOUR_BEFORE.end),
)


def order_timeline(orders: DataFrame) -> Timeline:
    """Build a timeline of orders by device and order creation time."""
    return Timeline(orders, "device_id", "order_creation_time", "order_id")


def log_timeline(log: DataFrame) -> Timeline:
    """Build a poll or status timeline by device and creation time, with ``seq`` as optional tiebreaker."""
    return Timeline(
        log, "device_id", "creation_time", "seq" if "seq" in log.columns else None
    )


def poll_failed() -> Column:
    """Return whether a poll has an error code, regardless of its status code."""
    return F.col("error_code").isNotNull()


def failure_conditions() -> dict[str, Column]:
    """Return a status code predicate for each poll failure category."""
    status = F.col("status_code")
    return {
        "no_response": status == 0,
        "client_error": status.between(400, 499),
        "server_error": status.between(500, 599),
    }


def error_label() -> Column:
    """Return a poll's raw error code, or ``WITHOUT_ERR`` if it is null."""
    return fill_nulls_with_label(F.col("error_code"), WITHOUT_ERR)


def status_timeline(statuses: DataFrame) -> Timeline:
    """Build a status timeline with only the lookup columns, to reduce shuffle size."""
    lookup_cols = ("seq", "device_id", "creation_time", "status")
    return log_timeline(
        statuses.select([name for name in lookup_cols if name in statuses.columns])
    )


def status_columns(row: Column) -> dict[str, Column]:
    """Extract ``status_time`` and ``status`` from a matched status row.

    The status is ``UNKNOWN`` if there is no match or the matched status is null.
    """
    return {
        "status_time": row["creation_time"],
        "status": fill_nulls_with_label(row["status"], UNKNOWN),
    }


def with_latest_status(anchors: Timeline, statuses: DataFrame) -> DataFrame:
    """Add ``status_columns`` for the device's latest status as of each anchor."""
    joined = asof_join(anchors, status_timeline(statuses), into="_status")
    return joined.withColumns(status_columns(F.col("_status"))).drop("_status")


def build_outage_timeline(statuses: Timeline) -> Timeline:
    """Build a timeline with one row per ``OFFLINE`` interval, timestamped by ``offline_since``.

    ``offline_until`` and ``next_status`` come from the closing row and are null for open outages.
    """
    intervals = build_state_intervals(statuses, "status")
    outages = intervals.rows.where(F.col("status") == OFFLINE).select(
        "device_id",
        F.col("valid_from").alias("offline_since"),
        F.col("valid_to").alias("offline_until"),
        F.col("next_state").alias("next_status"),
    )
    return intervals.derive(outages, time="offline_since")


def with_device_attributes(
    df: DataFrame, devices: DataFrame, *attributes: str
) -> DataFrame:
    """Left join device attributes, using ``UNKNOWN`` for nulls and unregistered devices."""
    lookup_df = devices.select("device_id", *attributes).distinct()
    filled_cols = {
        name: fill_nulls_with_label(F.col(name), UNKNOWN) for name in attributes
    }
    return lookup_join(df, lookup_df, ["device_id"], "left").withColumns(filled_cols)


def get_device_areas(devices: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of device and network area."""
    return devices.select("device_id", "area_id").dropna().distinct()
