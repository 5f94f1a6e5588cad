"""Device uptime and outages derived from the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import OFFLINE, ONLINE, log_timeline, build_outage_timeline
from dispatchlens.functions.time import (
    DAY,
    MINUTE,
    TimeWindow,
    duration,
    interval_to_seconds,
    period_start,
)
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.runs import build_state_intervals
from dispatchlens.operators.sweep import NextTime, SumBefore, Sweep
from dispatchlens.sources.tables import TIME, Tables
from dispatchlens.storage.scratch import scratch_path, write_table


def status_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the status log as a history table with one validity interval per run of a status."""
    intervals = build_state_intervals(
        log_timeline(Tables(spark, data_dir).statuses), "status"
    )
    history = intervals.rows.drop("next_state")
    return write_table(history, output or scratch_path(spark, "status-intervals"))


def device_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily online, offline and unknown seconds from each device's first to last log date."""
    statuses = log_timeline(Tables(spark, data_dir).statuses)
    start = F.col("creation_time")
    end = F.col("next_time")
    intervals = statuses.placed().sweep_instants().fold(next_time=NextTime(start)).rows
    epoch_day_bounds = [
        F.unix_date(time.cast("date")) for time in (start, F.coalesce(end, start))
    ]
    date = F.date_from_unix_date("day")
    day_start = date.cast(TIME)
    seconds = interval_to_seconds(
        F.least(end, day_start + duration(DAY)) - F.greatest(start, day_start)
    )
    online_seconds, offline_seconds = (
        F.sum(F.when(F.col("status") == status, seconds).otherwise(0))
        for status in (ONLINE, OFFLINE)
    )
    return (
        intervals.withColumn("day", F.explode(F.sequence(*epoch_day_bounds)))
        .groupBy("device_id", date.alias("status_date"))
        .agg(
            online_seconds.cast("double").alias("online_seconds"),
            offline_seconds.cast("double").alias("offline_seconds"),
            (DAY - online_seconds - offline_seconds)
            .cast("double")
            .alias("unknown_seconds"),
        )
    )


def flapping_devices(
    spark: SparkSession, data_dir: str, within: float = 10 * MINUTE, min_drops: int = 4
) -> DataFrame:
    """Find devices with at least ``min_drops`` disconnects in a sliding ``within``-second window."""
    outages = build_outage_timeline(log_timeline(Tables(spark, data_dir).statuses))
    outages = outages.derive(outages.rows.select(outages.key, outages.time))
    probe = Probe(outages, outages)
    rolling_counts = probe.totals(F.lit(1), [TimeWindow("recent_drops", -within, 0)])
    peak_sort_key = F.struct(-F.col("recent_drops"), "offline_since")
    return (
        probe.attach(rolling_counts)
        .groupBy("device_id")
        .agg(
            F.max("recent_drops").alias("peak_drops"),
            F.min_by("offline_since", peak_sort_key).alias("peak_time"),
            F.count("*").alias("total_drops"),
        )
        .where(F.col("peak_drops") >= min_drops)
    )


def concurrent_offline_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fleet's offline devices at the end of each minute in which an outage began or ended."""
    bounds = F.posexplode(F.array("offline_since", "offline_until")).alias(
        "is_end", "time"
    )
    minute_counts = (
        build_outage_timeline(log_timeline(Tables(spark, data_dir).statuses))
        .rows.select(bounds)
        .select(period_start("time", MINUTE).alias("minute_start"), "is_end")
        .groupBy("minute_start")
        .agg(
            F.count_if(F.col("is_end") == 0).alias("outages_begun"),
            F.count_if(F.col("is_end") == 1).alias("outages_ended"),
        )
    )
    net_change = F.col("outages_begun") - F.col("outages_ended")
    running_totals = (
        Sweep.over_all(minute_counts, ["minute_start"])
        .fold(earlier=SumBefore(net_change))
        .rows
    )
    return running_totals.select(
        *minute_counts.columns, (F.col("earlier") + net_change).alias("offline_devices")
    )
