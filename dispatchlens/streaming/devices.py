"""Streaming jobs that track each device's current state and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import (
    OFFLINE,
    ONLINE,
    UNKNOWN,
    log_timeline,
    build_outage_timeline,
    poll_failed,
)
from dispatchlens.functions.columns import fill_nulls_with_label, stack
from dispatchlens.functions.time import time_offset
from dispatchlens.sources.tables import STATUS_COLUMNS, TIME, Tables
from dispatchlens.storage.calendars import DeviceDateIndex, get_device_dates
from dispatchlens.storage.store import Table
from dispatchlens.streaming.job import StreamJob, replay

DEVICE_STATES = Table(
    "device_states",
    {
        "device_id": "bigint",
        "status": "string",
        "status_time": TIME,
        "last_poll_time": TIME,
        "last_success_time": TIME,
    },
    key=["device_id"],
)
STATUS_LOG = Table("status_log", STATUS_COLUMNS, dated_by="creation_time")
OUTAGES = Table(
    "outages",
    {"device_id": "bigint", "offline_since": TIME, "offline_until": TIME},
    key=["device_id", "offline_since"],
    dated_by="offline_since",
)

# Sentinel seq value with the lowest priority when breaking timestamp ties.
MAX_SEQ = 2**63 - 1


class DeviceState(StreamJob):
    """Tracks each device's latest status and last contact for the dispatcher.

    Every value is a max aggregate, so a late row never overwrites a newer one, and a hot device's
    rows are partially aggregated in each task before its single state row is updated.
    """

    feeds = ("polls", "statuses")
    output_mode = "update"

    def stream(self) -> DataFrame:
        event_time = F.col("creation_time")
        is_poll = F.col("feed") == "polls"
        latest = F.max(
            F.when(~is_poll, F.struct(event_time, F.bitwise_not("seq"), "status"))
        )
        return (
            log_timeline(super().stream())
            .placed()
            .rows.groupBy("device_id")
            .agg(
                fill_nulls_with_label(latest["status"], UNKNOWN).alias("status"),
                latest["creation_time"].alias("status_time"),
                F.max(F.when(is_poll, event_time)).alias("last_poll_time"),
                F.max(F.when(is_poll & ~poll_failed(), event_time)).alias(
                    "last_success_time"
                ),
            )
        )

    def merge(self, batch: DataFrame) -> None:
        self.store.write(DEVICE_STATES, batch)

    def result(self) -> DataFrame:
        return self.store.read(DEVICE_STATES)


class Outages(StreamJob):
    """Maintains one row per outage, updated when a late status row splits it or moves its start.

    A new row can only affect the surrounding outage and how the next row is interpreted, so a batch
    recomputes each device's affected dates and the next date that has rows. Synthetic status events
    derived from the stored outages replace the rest of the log.
    """

    feeds = ("statuses",)

    def merge(self, batch: DataFrame) -> None:
        store = self.store
        log_index = DeviceDateIndex(STATUS_LOG)
        outage_index = DeviceDateIndex(OUTAGES)
        new_events = store.write(STATUS_LOG, log_timeline(batch).placed().rows)
        snapshot = store.published()
        history = log_index.around(
            snapshot, get_device_dates(new_events, "creation_time"), first="date"
        )
        events = stack([new_events, history])
        stale_df = outage_index.around(
            snapshot, get_device_dates(events, "creation_time"), last="date"
        )
        bounds = F.create_map(
            F.lit(OFFLINE), "offline_since", F.lit(ONLINE), "offline_until"
        )
        synthetic_events = stale_df.select(
            "device_id", F.explode(bounds).alias("status", "creation_time")
        )
        outages = build_outage_timeline(
            log_timeline(
                stack([events, synthetic_events.withColumn("seq", F.lit(MAX_SEQ))])
            )
        )
        run_concurrently(
            self.spark,
            lambda: outage_index.replace(store, stale_df, outages.rows),
            lambda: log_index.record(store, new_events),
        )

    def result(self) -> DataFrame:
        seconds = time_offset(F.col("offline_until"), F.col("offline_since"))
        return self.store.read(OUTAGES).withColumn("seconds", seconds)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls and statuses through ``DeviceState`` and return each device's final state."""
    return replay(DeviceState, Tables(spark, data_dir))


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status log through ``Outages`` and return the final outage table."""
    return replay(Outages, Tables(spark, data_dir))
