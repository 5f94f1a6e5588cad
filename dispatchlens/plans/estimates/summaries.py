"""Write summaries of the poll log and compute estimates from them without rescanning the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    ANALYSIS_WINDOWS,
    log_timeline,
    order_timeline,
    poll_failed,
)
from dispatchlens.functions.time import HOUR, MINUTE, duration, period_start
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import scratch_path, write_table

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14


def summarize_poll_times(polls: DataFrame, precision: int = MINUTE) -> DataFrame:
    """Count polls per device and time bucket.

    Each bucket is represented by its midpoint, which is within ``precision`` seconds of its polls.
    """
    midpoint = period_start("creation_time", 2 * precision) + duration(precision)
    bucketed_polls = log_timeline(polls).placed().rows.withColumn("midpoint", midpoint)
    return bucketed_polls.groupBy("device_id", "midpoint").agg(
        F.count("*").alias("polls")
    )


def estimate_poll_counts(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Estimate each order's poll count per analysis window.

    Only polls within the summary's precision of a window boundary can be miscounted.
    """
    probe = Probe(order_timeline(orders), Timeline(summary, "device_id", "midpoint"))
    totals = probe.totals(F.col("polls"), ANALYSIS_WINDOWS)
    columns = {f"polls_{name}": total for name, total in totals.items()}
    return probe.attach(columns).select("order_id", *columns)


def approx_poll_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a poll summary and use it in place of the log to estimate per-order window counts."""
    tables = Tables(spark, data_dir)
    summary = summarize_poll_times(tables.polls)
    stored_summary = write_table(summary, output or scratch_path(spark, "poll-summary"))
    return estimate_poll_counts(tables.orders, stored_summary)


def sketch_hourly_devices(polls: DataFrame) -> DataFrame:
    """Compute hourly poll counts and HyperLogLog sketches of the polling and failing devices."""
    device_id = F.col("device_id")
    return (
        log_timeline(polls)
        .placed()
        .rows.withColumn("hour_start", period_start("creation_time", HOUR))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("polls"),
            F.hll_sketch_agg(device_id, SKETCH_BITS).alias("polling"),
            F.hll_sketch_agg(F.when(poll_failed(), device_id), SKETCH_BITS).alias(
                "failing"
            ),
        )
    )


def estimate_active_devices(
    hourly_sketches: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Estimate distinct devices per hour and, by merging sketches, over a trailing window."""
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1)))
    rolling_counts = (
        hourly_sketches.select("hour_start", "polling", hour_offset.alias("ahead"))
        .groupBy(
            (F.col("hour_start") + F.col("ahead") * duration(HOUR)).alias("hour_start")
        )
        .agg(
            _estimate_cardinality(F.hll_union_agg("polling")).alias(
                f"devices_{window_hours}h"
            )
        )
    )
    return hourly_sketches.select(
        "hour_start",
        "polls",
        _estimate_cardinality(F.col("polling")).alias("devices"),
        _estimate_cardinality(F.col("failing")).alias("failing_devices"),
    ).join(rolling_counts, "hour_start")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count of ``sketch``.

    The self-union forces a register-only estimate, which does not depend on input row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_active_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches and estimate the hourly and rolling 24-hour active device counts."""
    sketches = sketch_hourly_devices(Tables(spark, data_dir).polls)
    return estimate_active_devices(
        write_table(sketches, output or scratch_path(spark, "sketches"))
    )
