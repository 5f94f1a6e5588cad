"""Expire old log rows without changing report results for orders at or after the cutoff."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import REPORT_COVERING_WINDOW
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import duration, timestamp_literal
from dispatchlens.operators.ranking import top_n_per_group
from dispatchlens.sources.tables import POLL_COLUMNS, STATUS_COLUMNS, TIME, Tables
from dispatchlens.storage.scratch import scratch_path
from dispatchlens.storage.store import Store, Table

RETENTION_CUTOFF = "2024-03-10 00:00:00"

# Retention uses creation_time, or received_time if device_id or creation_time is null.
LOGS = [
    Table(name, {**columns, "ages_from": TIME}, dated_by="ages_from")
    for name, columns in (
        ("polling_events", POLL_COLUMNS),
        ("connectivity_status", STATUS_COLUMNS),
    )
]
EXPIRIES = Table(
    "expiries",
    {"table_name": "string", "cutoff": TIME, "kept": "bigint", "expired": "bigint"},
)


class RetainedLogs:
    """Poll and status logs, partitioned by date so expiry rewrites only the affected partitions."""

    def __init__(self, store: Store):
        self._store = store

    def append(self, batch_name: str, polls: DataFrame, statuses: DataFrame) -> None:
        """Append a batch to both logs. The write is idempotent per ``batch_name``."""
        retention_time = F.when(
            _has_device_and_time(), F.col("creation_time")
        ).otherwise(F.col("received_time"))
        dated_logs = [
            df.withColumn("ages_from", retention_time) for df in (polls, statuses)
        ]
        self._store.apply(
            batch_name, 0, lambda: self._store.write_all(*zip(LOGS, dated_logs))
        )

    def expire(self, cutoff: str) -> None:
        """Expire rows not needed by orders from ``cutoff`` on and record counts in ``EXPIRIES``.

        The retention boundary is the earliest window start of such an order. All rows at or after
        it are retained, along with each device's latest row before it. Both logs are updated
        atomically, so an interrupted run is safe to retry. Expired files are deleted if this run
        wrote them; otherwise they are listed by ``unused_folders``.
        """
        store = self._store

        def expire_logs() -> None:
            tasks = [partial(self._expire, table, cutoff) for table in LOGS]
            store.write(EXPIRIES, stack(run_concurrently(store.spark, *tasks)))

        store.apply("expiry", store.version, expire_logs)
        store.remove_own_unused_folders()

    def kept_rows(self, cutoff: str) -> DataFrame:
        """Return the rows stored after an expiry at ``cutoff``, with their retention ``reason``."""
        is_recent = F.col("creation_time") >= _retention_boundary(cutoff)
        age_reason = F.when(is_recent, "recent").otherwise("carried")
        reason = F.when(_has_device_and_time(), age_reason).otherwise("unmatchable")
        columns = ["seq", "device_id", "creation_time", reason.alias("reason")]
        return stack(
            self._store.read(table).select(
                F.lit(table.name).alias("table_name"), *columns
            )
            for table in LOGS
        )

    def _expire(self, table: Table, cutoff: str) -> DataFrame:
        store = self._store
        boundary = _retention_boundary(cutoff)
        ((boundary_date,),) = (
            store.spark.range(1).select(boundary.cast("date")).collect()
        )
        original_rows = store.read(table)
        affected_rows = store.read(table, lambda date: date <= boundary_date)
        is_recent = F.col("ages_from") >= boundary
        latest_first = [F.desc("creation_time"), F.col("seq")]
        carried_forward = top_n_per_group(
            affected_rows.where(~is_recent & _has_device_and_time()),
            ["device_id"],
            latest_first,
            1,
        )
        store.drop_dates(table, through=boundary_date)
        store.write(table, stack([affected_rows.where(is_recent), carried_forward]))
        retained_count, original_count = (
            df.agg(F.count("*")).scalar() for df in (store.read(table), original_rows)
        )
        audit_columns = (
            F.lit(table.name),
            timestamp_literal(cutoff),
            retained_count,
            original_count - retained_count,
        )
        return (
            store.spark.range(1, numPartitions=1)
            .select(*audit_columns)
            .toDF(*EXPIRIES.columns)
        )


def _has_device_and_time() -> Column:
    return F.isnotnull("device_id") & F.isnotnull("creation_time")


def _retention_boundary(cutoff: str) -> Column:
    return timestamp_literal(cutoff) + duration(REPORT_COVERING_WINDOW.start)


def log_retention(
    spark: SparkSession, data_dir: str, cutoff: str = RETENTION_CUTOFF
) -> DataFrame:
    """Store both logs, apply retention for orders from ``cutoff`` on, and return retained rows."""
    tables = Tables(spark, data_dir)
    logs = RetainedLogs(Store(spark, scratch_path(spark, "logs")))
    logs.append("all", tables.polls, tables.statuses)
    logs.expire(cutoff)
    return logs.kept_rows(cutoff)
