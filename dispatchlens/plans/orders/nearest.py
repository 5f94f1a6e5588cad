"""As-of joins and nearest-event lookups for orders, not limited to the report windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, order_timeline
from dispatchlens.functions.time import MINUTE, time_offset
from dispatchlens.operators.asof import asof_join, join_nearest_events
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.timeline import Timeline
from dispatchlens.plans.reports.layout import POLL_AFTER, POLL_BEFORE
from dispatchlens.sources.tables import Tables

_POLL_FIELDS = (
    "event.seq",
    "event.creation_time",
    "event.status_code",
    "event.error_code",
)


def _events(log: DataFrame, *payload_columns: str) -> Timeline:
    return log_timeline(
        log.select("seq", "device_id", "creation_time", *payload_columns)
    )


def _event_offset() -> Column:
    return time_offset(F.col("event.creation_time"), F.col("order_creation_time"))


def poll_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times of the last poll at or before each order and the first at or after it."""
    tables = Tables(spark, data_dir)
    probe = Probe(order_timeline(tables.orders), log_timeline(tables.polls))
    times = dict(zip((POLL_BEFORE, POLL_AFTER), probe.nearest_times()))
    return probe.attach(times).select("order_id", *times)


def asof_join_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the latest poll at or before it, returning one row per tied poll."""
    tables = Tables(spark, data_dir)
    polls = _events(tables.polls, "status_code", "error_code")
    joined = asof_join(
        order_timeline(tables.orders), polls, direction="backward", ties="all"
    )
    return joined.select("order_id", *_POLL_FIELDS)


def asof_join_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the first poll at or after it and compute the wait in seconds."""
    tables = Tables(spark, data_dir)
    polls = _events(tables.polls, "status_code", "error_code")
    joined = asof_join(order_timeline(tables.orders), polls, direction="forward")
    return joined.select(
        "order_id", *_POLL_FIELDS, _event_offset().alias("wait_seconds")
    )


def asof_join_nearest(
    spark: SparkSession, data_dir: str, tolerance: float = 3 * MINUTE
) -> DataFrame:
    """Join each order to the nearest status row within ``tolerance`` seconds on either side."""
    tables = Tables(spark, data_dir)
    orders = order_timeline(tables.orders)
    statuses = _events(tables.statuses, "status")
    joined = asof_join(orders, statuses, direction="nearest", tolerance=tolerance)
    return joined.select(
        "order_id", "event.seq", "event.status", _event_offset().alias("offset_seconds")
    )


def dense_rank_by_time(spark: SparkSession, data_dir: str, times: int = 3) -> DataFrame:
    """Return all polls at the ``times`` nearest distinct timestamps on each side of an order."""
    tables = Tables(spark, data_dir)
    polls = _events(tables.polls, "status_code")
    return join_nearest_events(
        order_timeline(tables.orders), polls, times, dense=True
    ).select(
        "order_id",
        "side",
        "event.seq",
        F.col("rank").alias("time_rank"),
        "event.creation_time",
        "event.status_code",
    )


def row_number_by_time(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the last ``rows`` status rows at or before each order, ranked by recency."""
    tables = Tables(spark, data_dir)
    statuses = _events(tables.statuses, "status")
    age = time_offset(F.col("order_creation_time"), F.col("event.creation_time"))
    return join_nearest_events(
        order_timeline(tables.orders), statuses, rows, sides=["before"]
    ).select(
        "order_id",
        F.col("rank").alias("recency"),
        "event.seq",
        "event.status",
        age.alias("age_seconds"),
    )
