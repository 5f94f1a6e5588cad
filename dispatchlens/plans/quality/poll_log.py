"""Maintain a stored poll log that is deduplicated within and across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.plans.deliveries import DELIVERY_CUTOFF, split_deliveries
from dispatchlens.sources.tables import TIME, Tables
from dispatchlens.storage.merging import upsert_aggregates
from dispatchlens.storage.scratch import scratch_path
from dispatchlens.storage.store import Store, Table

# Deduplication key for polls, compared with null-safe equality.
POLL_KEY_COLUMNS = {
    "device_id": "bigint",
    "creation_time": TIME,
    "status_code": "int",
    "error_code": "string",
}
MERGED_POLLS = Table(
    "merged_polls",
    {
        "first_seq": "bigint",
        **POLL_KEY_COLUMNS,
        "first_received_time": TIME,
        "copies": "bigint",
    },
    key=list(POLL_KEY_COLUMNS),
    dated_by="creation_time",
)


def merge_polls(store: Store, batch_name: str, batch: DataFrame) -> None:
    """Upsert a batch of polls, reading only the affected date partitions.

    The merge is idempotent per ``batch_name``, and batches can be applied in any order.
    """
    renames = {"seq": "first_seq", "received_time": "first_received_time"}
    polls = batch.withColumnsRenamed(renames).withColumn("copies", F.lit(1))
    aggregates = {"first_seq": F.min, "first_received_time": F.min, "copies": F.sum}
    store.apply(
        batch_name, 0, lambda: upsert_aggregates(store, MERGED_POLLS, polls, aggregates)
    )


def poll_log_merge(
    spark: SparkSession, data_dir: str, cutoff: str = DELIVERY_CUTOFF
) -> DataFrame:
    """Store the polls received before ``cutoff``, merge in the rest, and return the stored log."""
    store = Store(spark, scratch_path(spark, "poll-log"))
    batches = split_deliveries(Tables(spark, data_dir).polls, cutoff)
    for batch_name, batch in zip(("before-cutoff", "after-cutoff"), batches):
        merge_polls(store, batch_name, batch)
    return store.read(MERGED_POLLS)
