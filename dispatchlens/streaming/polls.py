"""Streaming jobs that consume only the poll feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, poll_failed, with_device_attributes
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import HOUR, period_start
from dispatchlens.operators.joins import lookup_join
from dispatchlens.plans.quality.poll_log import POLL_KEY_COLUMNS
from dispatchlens.sources.tables import POLL_COLUMNS, TIME, Tables
from dispatchlens.storage.merging import upsert_aggregates, build_date_filter
from dispatchlens.storage.store import Table
from dispatchlens.streaming.job import StreamJob, replay

DISTINCT_POLLS = Table("distinct_polls", POLL_KEY_COLUMNS, dated_by="creation_time")
REJECTED_POLLS = Table("rejected_polls", POLL_COLUMNS)

_HEALTH_COUNTS = ("polls", "failed_polls", "no_response_polls")
PROVIDER_HOURS = Table(
    "provider_hours",
    {
        "provider": "string",
        "hour_start": TIME,
        **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
    },
    key=["provider", "hour_start"],
)


class PollDedup(StreamJob):
    """Deduplicates polls and writes rows with a null device ID or timestamp to a reject table.

    Duplicates can arrive arbitrarily late, so each batch is checked against the stored log.
    """

    feeds = ("polls",)

    def merge(self, batch: DataFrame) -> None:
        is_invalid = F.col("device_id").isNull() | F.col("creation_time").isNull()
        valid_df = log_timeline(batch).placed().rows.select(*POLL_KEY_COLUMNS)
        existing_df = self._stored_around(valid_df).withColumn("known", F.lit(True))
        # One aggregation deduplicates both within the batch and against stored rows, and partial
        # aggregation collapses heavily duplicated polls before the shuffle.
        polls = (
            stack([valid_df, existing_df])
            .groupBy(*POLL_KEY_COLUMNS)
            .agg(F.max("known").alias("known"))
        )
        new_polls = polls.where(F.isnull("known"))
        self.store.write_all(
            (DISTINCT_POLLS, new_polls), (REJECTED_POLLS, batch.where(is_invalid))
        )

    def _stored_around(self, polls: DataFrame) -> DataFrame:
        """Return duplicate candidates: stored polls that match ``polls`` on device and hour."""
        existing_df = self.store.read(
            DISTINCT_POLLS, build_date_filter(polls, "creation_time")
        )
        hour = period_start("creation_time", HOUR).alias("hour")
        keys = polls.select("device_id", hour).distinct()
        return lookup_join(
            existing_df.select("*", hour), keys, keys.columns, "left_semi"
        ).drop("hour")

    def result(self) -> DataFrame:
        return self.store.read(DISTINCT_POLLS)


class ProviderHealth(StreamJob):
    """Counts polls and failures per network provider and hour, using the ``devices`` dimension."""

    feeds = ("polls",)

    def __init__(self, *args, devices: DataFrame, **options):
        super().__init__(*args, **options)
        self._devices = devices

    def merge(self, batch: DataFrame) -> None:
        conditions = (F.lit(True), poll_failed(), F.col("status_code") == 0)
        # Pre-aggregate per device so that a hot device does not skew the dimension join.
        device_counts = (
            batch.withColumn("hour_start", period_start("creation_time", HOUR))
            .groupBy("device_id", "hour_start")
            .agg(
                *[
                    F.count_if(cond).alias(name)
                    for name, cond in zip(_HEALTH_COUNTS, conditions)
                ]
            )
        )
        counts = with_device_attributes(device_counts, self._devices, "provider")
        upsert_aggregates(
            self.store, PROVIDER_HOURS, counts, dict.fromkeys(_HEALTH_COUNTS, F.sum)
        )

    def result(self) -> DataFrame:
        return self.store.read(PROVIDER_HOURS)


def stream_poll_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls through ``PollDedup`` and return the deduplicated log."""
    return replay(PollDedup, Tables(spark, data_dir))


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls through ``ProviderHealth`` and return the final hourly counts."""
    tables = Tables(spark, data_dir)
    return replay(ProviderHealth, tables, devices=tables.devices)
