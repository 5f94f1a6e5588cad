"""Shared streaming job infrastructure: file sources, checkpointing and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchlens.concurrency import run_concurrently
from dispatchlens.functions.columns import stack
from dispatchlens.plans.deliveries import DELIVERY_CUTOFF, split_deliveries
from dispatchlens.sources.folders import create_folder
from dispatchlens.sources.tables import (
    ORDER_COLUMNS,
    POLL_COLUMNS,
    STATUS_COLUMNS,
    Tables,
    ddl,
)
from dispatchlens.storage.scratch import scratch_path
from dispatchlens.storage.store import Store

# Maps each inbox subfolder to the declared schema of its Parquet files.
FEEDS = {"orders": ORDER_COLUMNS, "polls": POLL_COLUMNS, "statuses": STATUS_COLUMNS}

# By default, Spark ignores files last modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for jobs that watch ``inbox`` and store tables and checkpoints in ``folder``.

    Spark retries a micro-batch if the query stopped before committing it. The store detects retries
    by batch ID, so a job can be stopped at any time without losing or duplicating rows.
    """

    feeds: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.store = Store(spark, f"{folder}/tables")
        self._progress = f"{folder}/progress"
        self._read_options = {"maxFileAge": MAX_FILE_AGE}
        if files_per_batch:
            self._read_options["maxFilesPerTrigger"] = files_per_batch

    def stream(self) -> DataFrame:
        """Return the union of the job's feeds, with a ``feed`` column naming each row's source."""
        return stack(
            self.spark.readStream.options(**self._read_options)
            .schema(ddl(FEEDS[feed]))
            .parquet(create_folder(self.spark, f"{self.inbox}/{feed}"))
            .withColumn("feed", F.lit(feed))
            for feed in self.feeds
        )

    @abstractmethod
    def merge(self, batch: DataFrame) -> None:
        """Merge one micro-batch into the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream().writeStream.outputMode(self.output_mode).trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self._progress)
            .foreachBatch(self._apply)
            .start()
        )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data and stop."""
        self.start().awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.apply("stream", batch_id, lambda: self.merge(batch)):
            # A retried batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()


def select_feed(batch: DataFrame, feed: str) -> DataFrame:
    """Select one feed's rows and columns from a micro-batch."""
    return batch.where(F.col("feed") == feed).select(*FEEDS[feed])


def replay(
    job_type: type[StreamJob],
    tables: Tables,
    cutoff: str = DELIVERY_CUTOFF,
    **options: object,
) -> DataFrame:
    """Replay stored tables through a job in arrival order, restarting the job at ``cutoff``."""
    inbox, folder = (scratch_path(tables.spark, name) for name in ("inbox", "stream"))
    deliveries = [
        split_deliveries(getattr(tables, feed), cutoff) for feed in job_type.feeds
    ]
    for delivery in zip(*deliveries):
        writes = [
            partial(df.write.parquet, f"{inbox}/{feed}", mode="append")
            for feed, df in zip(job_type.feeds, delivery)
        ]
        run_concurrently(tables.spark, *writes)
        job_type(tables.spark, inbox, folder, **options).catch_up()
    return job_type(tables.spark, inbox, folder, **options).result()
