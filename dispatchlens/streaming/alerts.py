"""Streaming alert tables in which late-arriving polls can raise or retract alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, poll_failed
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import MINUTE, period_start, time_offset
from dispatchlens.operators.runs import sessionize
from dispatchlens.operators.timeline import Timeline
from dispatchlens.sources.tables import TIME, Tables
from dispatchlens.storage.calendars import DeviceDateIndex, get_device_dates
from dispatchlens.storage.merging import upsert_aggregates, build_date_filter
from dispatchlens.storage.store import Table
from dispatchlens.streaming.job import StreamJob, replay

FAILURE_WINDOW = "10 minutes"
FAILURE_WINDOW_STEP = "5 minutes"
MIN_POLLS_TO_ALERT = 5
SILENCE_TIMEOUT = 3 * MINUTE

_WINDOW_KEY = ["device_id", "window_start"]
_WINDOW_COLUMNS = {
    "device_id": "bigint",
    "window_start": TIME,
    "polls": "bigint",
    "failed_polls": "bigint",
}
WINDOW_COUNTS = Table(
    "window_counts", _WINDOW_COLUMNS, _WINDOW_KEY, dated_by="window_start"
)
FAILURE_ALERTS = Table(
    "failure_alerts", _WINDOW_COLUMNS, _WINDOW_KEY, dated_by="window_start"
)
SILENCES = Table(
    "silences",
    {
        "device_id": "bigint",
        "first_contact": TIME,
        "last_contact": TIME,
        "resumed_time": TIME,
    },
    key=["device_id", "last_contact"],
    dated_by="last_contact",
)


class FailureAlerts(StreamJob):
    """Raises an alert for each device and sliding window where at least half the polls failed."""

    feeds = ("polls",)

    def merge(self, batch: DataFrame) -> None:
        window = F.window("creation_time", FAILURE_WINDOW, FAILURE_WINDOW_STEP)
        polls = (
            log_timeline(batch)
            .placed()
            .rows.select(
                "device_id",
                window["start"].alias("window_start"),
                F.lit(1).alias("polls"),
                poll_failed().cast("int").alias("failed_polls"),
            )
        )
        aggregations = {"polls": F.sum, "failed_polls": F.sum}
        updated_counts = upsert_aggregates(
            self.store, WINDOW_COUNTS, polls, aggregations
        )
        is_alert = F.col("polls").between(MIN_POLLS_TO_ALERT, 2 * F.col("failed_polls"))
        existing_alerts = self.store.read(
            FAILURE_ALERTS, build_date_filter(updated_counts, "window_start")
        )
        stale_df = existing_alerts.join(updated_counts, _WINDOW_KEY, "left_semi")
        self.store.write(FAILURE_ALERTS, updated_counts.where(is_alert), stale_df)

    def result(self) -> DataFrame:
        return self.store.read(FAILURE_ALERTS)


class SilenceAlerts(StreamJob):
    """Raises an alert when a successful poll is not followed by another within the timeout.

    The next successful poll closes the alert. Each alert also records the start of the session it
    ends. New polls can only extend or merge existing sessions, so the alerts are the only state
    needed and raw polls are not stored.
    """

    feeds = ("polls",)

    def merge(self, batch: DataFrame) -> None:
        contacts = log_timeline(batch).placed().where(~poll_failed())
        event_time = F.col("creation_time")
        silence_index = DeviceDateIndex(SILENCES)
        stale_df = silence_index.around(
            self.store, get_device_dates(contacts.rows, contacts.time)
        )
        # Polls in one timeout-sized bucket always share a session, so keep only the first and last.
        new_spans = (
            contacts.rows.withColumn(
                "period", period_start(event_time, SILENCE_TIMEOUT)
            )
            .groupBy("device_id", "period")
            .agg(
                F.min(event_time).alias("first_contact"),
                F.max(event_time).alias("last_contact"),
            )
        )
        spans = Timeline(
            stack([stale_df, new_spans]), "device_id", "first_contact", bounded=True
        )
        sessions = sessionize(spans, SILENCE_TIMEOUT, end="last_contact")
        # The next contact is either in the loaded rows or in an unread date partition, in which
        # case the stored resumed_time supplies it.
        next_loaded, next_stored = (
            F.when(F.max(column) > F.max("last_contact"), F.max(column))
            for column in ("next_time", "resumed_time")
        )
        alerts = sessions.groupBy(
            "device_id", F.col("session_start").alias("first_contact")
        ).agg(
            F.max("last_contact").alias("last_contact"),
            F.least(next_loaded, next_stored).alias("resumed_time"),
        )
        silence_index.replace(self.store, stale_df, alerts)

    def result(self) -> DataFrame:
        seconds = time_offset(F.col("resumed_time"), F.col("last_contact"))
        return (
            self.store.read(SILENCES)
            .drop("first_contact")
            .withColumn("silent_seconds", seconds)
        )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls through ``FailureAlerts`` and return the final alerts."""
    return replay(FailureAlerts, Tables(spark, data_dir))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls through ``SilenceAlerts`` and return the final alerts."""
    return replay(SilenceAlerts, Tables(spark, data_dir))
