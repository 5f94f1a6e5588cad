"""Per-device polling analyses: sessions, failures and consistency with the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    ANALYSIS_WINDOWS,
    OFFLINE,
    log_timeline,
    poll_failed,
    with_latest_status,
)
from dispatchlens.functions.time import HOUR, MINUTE, interval_to_units
from dispatchlens.operators.cooldown import throttle
from dispatchlens.operators.pivot import pivot_count
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.ranking import get_latest_rows
from dispatchlens.operators.runs import sessionize
from dispatchlens.operators.sweep import Next
from dispatchlens.plans.reports.layout import DEFAULT_CODES
from dispatchlens.sources.tables import Tables


def daily_status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per device and date, in total and pivoted by declared status code."""
    polls = log_timeline(Tables(spark, data_dir).polls).placed().rows
    return pivot_count(
        polls.withColumn("poll_date", F.col("creation_time").cast("date")),
        ["device_id", "poll_date"],
        "status_code",
        "status_",
        DEFAULT_CODES.status_codes,
        total="polls",
    )


def latest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest poll, including ties; ``is_first`` marks the first in file order."""
    return get_latest_rows(log_timeline(Tables(spark, data_dir).polls)).select(
        "seq", "device_id", "creation_time", "status_code", "error_code", "is_first"
    )


def polling_sessions(
    spark: SparkSession, data_dir: str, gap: float = 10 * MINUTE
) -> DataFrame:
    """Sessionize each device's polls to find the periods when the application was running.

    Consecutive polls in a session are at most ``gap`` seconds apart.
    """
    longest_gap = F.zeroifnull(interval_to_units(F.max("pause")))
    return (
        sessionize(log_timeline(Tables(spark, data_dir).polls), gap)
        .groupBy("device_id", "session_start")
        .agg(
            F.max("creation_time").alias("session_end"),
            F.count("*").alias("polls"),
            F.count_if(poll_failed()).alias("failed_polls"),
            longest_gap.alias("longest_gap_seconds"),
        )
    )


def poll_failure_streaks(
    spark: SparkSession, data_dir: str, min_polls: int = 3
) -> DataFrame:
    """Find streaks of ``min_polls`` or more failed polls, with their first error and recovery time.

    Failures are grouped by the device's next successful poll, which uniquely identifies a streak.
    """
    polls = log_timeline(Tables(spark, data_dir).polls).placed()
    next_success = Next(F.when(~poll_failed(), F.struct("creation_time", "seq")))
    return (
        polls.sweep()
        .fold(recovery=next_success)
        .rows.where(poll_failed())
        .groupBy("device_id", "recovery")
        .agg(
            F.min(F.struct("creation_time", "seq", "error_code")).alias("first"),
            F.max("creation_time").alias("last_failed"),
            F.count("*").alias("polls"),
        )
        .where(F.col("polls") >= min_polls)
        .select(
            F.col("first.seq").alias("first_seq"),
            "device_id",
            F.col("first.creation_time").alias("started"),
            "last_failed",
            F.col("recovery.creation_time").alias("recovered"),
            "polls",
            F.col("first.error_code").alias("first_error_code"),
        )
    )


def alert_cooldown(
    spark: SparkSession, data_dir: str, quiet_seconds: int = HOUR
) -> DataFrame:
    """Simulate alerts for failed polls with a per-device cooldown of ``quiet_seconds``."""
    failures = log_timeline(Tables(spark, data_dir).polls).where(poll_failed())
    return throttle(failures, quiet_seconds).select(
        "device_id",
        F.col("number").alias("alert_no"),
        "seq",
        F.col("creation_time").alias("alert_time"),
        "suppressed",
    )


def poll_status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's polls and failures by its logged status as of the poll time."""
    tables = Tables(spark, data_dir)
    polls = tables.polls.select(
        "seq", "device_id", "creation_time", poll_failed().alias("failed")
    )
    return (
        with_latest_status(log_timeline(polls).placed(), tables.statuses)
        .groupBy("device_id", "status")
        .agg(F.count("*").alias("polls"), F.count_if("failed").alias("failed_polls"))
        .withColumn("failed_share", F.col("failed_polls") / F.col("polls"))
    )


def polls_around_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls and failures in the analysis windows around each ``OFFLINE`` event."""
    tables = Tables(spark, data_dir)
    disconnects = tables.statuses.where(F.col("status") == OFFLINE)
    anchors = log_timeline(disconnects.select("seq", "device_id", "creation_time"))
    probe = Probe(anchors, log_timeline(tables.polls))
    metrics = {
        "polls": probe.totals(F.lit(1), ANALYSIS_WINDOWS),
        "failed": probe.totals(poll_failed(), ANALYSIS_WINDOWS),
    }
    columns = {
        f"{metric}_{window.name}": totals[window.name]
        for window in ANALYSIS_WINDOWS
        for metric, totals in metrics.items()
    }
    return probe.attach(columns).drop("creation_time")
