"""Ingestion latency and clock skew between devices and the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    TimeWindow,
    duration,
    interval_to_units,
    is_on_side,
    time_offset,
)
from dispatchlens.sources.tables import Tables

DELAY_BUCKETS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
DELAYED_WINDOW = TimeWindow("delayed", HOUR, DAY)
# Ingestion never takes this long, so a larger gap means the device clock has the wrong date.
WRONG_DATE_THRESHOLD = 30 * DAY


def _union_log_arrivals(tables: Tables) -> DataFrame:
    """Union the poll and status logs, keeping their creation and received times."""
    columns = ["seq", "device_id", "creation_time", "received_time"]
    polls = tables.polls.select(F.lit("polling_events").alias("table_name"), *columns)
    return polls.union(tables.statuses.select(F.lit("connectivity_status"), *columns))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by log, arrival date and delay bucket to help set a report's allowed lateness."""
    delay = F.col("delay")
    bucket = F.when(delay.isNull(), "no_time").when(delay < duration(0), "early")
    for name, seconds in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= duration(seconds), name)
    return (
        _union_log_arrivals(Tables(spark, data_dir))
        .withColumn("delay", F.col("received_time") - F.col("creation_time"))
        .groupBy(
            "table_name",
            F.col("received_time").cast("date").alias("received_date"),
            bucket.otherwise("longer").alias("band"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("device_id").alias("devices"),
            interval_to_units(F.max(delay)).alias("max_delay_seconds"),
        )
    )


def status_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed arrival delay of each status row in seconds and minutes."""
    time_columns = F.col("received_time"), F.col("creation_time")
    return Tables(spark, data_dir).statuses.select(
        "seq",
        "device_id",
        "status",
        time_offset(*time_columns).alias("delay_seconds"),
        time_offset(*time_columns, MINUTE).alias("delay_minutes"),
    )


def delayed_log_rows(
    spark: SparkSession, data_dir: str, band: TimeWindow = DELAYED_WINDOW
) -> DataFrame:
    """Return log rows with a delay in ``band``; by default, those a daily rerun would pick up."""
    arrivals = _union_log_arrivals(Tables(spark, data_dir))
    return arrivals.where(band.holds(F.col("received_time"), F.col("creation_time")))


def fast_clock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows timestamped at or after their arrival, indicating a fast device clock."""
    arrivals = _union_log_arrivals(Tables(spark, data_dir))
    return arrivals.where(
        is_on_side(F.col("creation_time"), F.col("received_time"), "after")
    )


def device_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device's clock skew relative to the collector.

    Clock skew shifts polls out of their windows. A row cannot arrive before it was created, so
    ``lead_seconds`` is a lower bound on how far ahead the clock was.
    """
    clock_lead = F.col("creation_time") - F.col("received_time")
    threshold = duration(WRONG_DATE_THRESHOLD)
    max_lead = F.max(F.when(clock_lead.between(duration(0), threshold), clock_lead))
    clock_status = (
        F.when(F.col("rows_far_behind") + F.col("rows_far_ahead") > 0, "wrong_date")
        .when(F.col("lead_seconds") > 0, "fast")
        .otherwise("ok")
    )
    return (
        _union_log_arrivals(Tables(spark, data_dir))
        .where(F.isnotnull("device_id") & F.isnotnull("creation_time"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(clock_lead < -threshold).alias("rows_far_behind"),
            F.count_if(clock_lead > threshold).alias("rows_far_ahead"),
            F.zeroifnull(interval_to_units(max_lead)).alias("lead_seconds"),
        )
        .withColumn("verdict", clock_status)
    )
