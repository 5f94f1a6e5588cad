"""Measure how long the report must wait for late-arriving polls before its counts are complete."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import REPORT_COVERING_WINDOW, log_timeline, order_timeline
from dispatchlens.functions.time import DAY, HOUR, MICROSECOND, MINUTE, duration
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.sweep import SumBefore
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import Tables

WAIT_SECONDS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)


def count_missing_polls(
    orders: DataFrame, polls: DataFrame, waits: Sequence[int]
) -> DataFrame:
    """Count the polls a report would miss, per order and ``wait_seconds``.

    The wait starts when the order's last window closes. A poll is missing if it falls in one of the
    order's windows but arrives after the wait. Orders without a device or timestamp are excluded.
    """
    probe = Probe(order_timeline(orders).placed(), _missing_poll_deltas(polls, waits))

    def count_missing_after(wait: int) -> Column:
        missing_count = probe.read(
            SumBefore(F.when(F.col("wait") == wait, F.col("step")))
        )
        return F.struct(
            F.lit(wait).alias("wait_seconds"), missing_count.alias("missing_polls")
        )

    counts_by_wait = F.array(*map(count_missing_after, waits))
    return probe.attach({"by_wait": counts_by_wait}).select(
        "order_id", F.inline("by_wait")
    )


def _missing_poll_deltas(polls: DataFrame, waits: Sequence[int]) -> Timeline:
    """Emit deltas bounding the interval of order times for which each late poll is missing.

    ``step`` is 1 at the start and -1 at the exclusive end, so the running sum at an order's time
    is its missing poll count. On-time polls are filtered out early.
    """
    valid_polls = log_timeline(polls).placed()
    event_time = F.col("creation_time")
    interval_start = event_time - duration(REPORT_COVERING_WINDOW.end)
    interval_end = F.least(
        event_time - duration(REPORT_COVERING_WINDOW.start - MICROSECOND),
        F.col("received_time")
        - duration(REPORT_COVERING_WINDOW.end)
        - F.col("wait") * duration(1),
    )
    deltas = F.array(
        F.struct(interval_start, F.lit(1)), F.struct(interval_end, F.lit(-1))
    )
    delta_rows = (
        valid_polls.rows.withColumn("delay", F.col("received_time") - event_time)
        .withColumn("wait", F.explode(F.lit(list(waits))))
        .where(F.col("delay") > F.col("wait") * duration(1))
        .select(
            "seq", "device_id", "wait", F.inline(deltas).alias("creation_time", "step")
        )
    )
    return replace(valid_polls, rows=delta_rows)


def report_settling_curve(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """Compute the share of orders whose poll counts are complete after each wait."""
    tables = Tables(spark, data_dir)
    return (
        count_missing_polls(tables.orders, tables.polls, waits)
        .groupBy("wait_seconds")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("missing_polls") == 0).alias("settled_orders"),
            F.sum("missing_polls").alias("missing_polls"),
        )
        .withColumn("settled_share", F.col("settled_orders") / F.col("orders"))
    )
