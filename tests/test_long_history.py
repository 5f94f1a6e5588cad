"""Stored tables that span many days: batches stay exact and read only nearby date partitions."""

import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dispatchlens.catalog import JOBS, STREAMS
from dispatchlens.plain_sql import load_job_sql
from dispatchlens.plans.quality.retention import (
    EXPIRIES,
    RETENTION_CUTOFF,
    RetainedLogs,
)
from dispatchlens.plans.reports.backfill import DailyBackfill, summarize_by_date
from dispatchlens.plans.reports.connectivity import Dataset
from dispatchlens.plans.reports.stored import StoredReport
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.store import Store
from tests.compare import assert_matches_sql
from tests.made_up import write_tables

START_DATE = datetime(2024, 1, 1)
DATE_PARTITIONED_STREAMS = [
    "order_report",
    "outages",
    "silence_alerts",
    "failure_alerts",
]


def build_tables_at(
    spark, data_dir: Path, device_times: list[tuple[int, datetime]]
) -> Tables:
    """Build tables with one order, six polls and two statuses around each (device, time) pair."""
    rng = random.Random(len(device_times))
    orders = []
    polls = []
    statuses = []
    for device, base_time in device_times:
        times = [base_time + timedelta(minutes=rng.randrange(-5, 6)) for _ in range(9)]
        orders.append((len(orders), device, times[0], 0))
        for time in times[1:7]:
            polls.append(
                (len(polls), device, time, 200, rng.choice([None, "TIMEOUT"]), time)
            )
        for time in times[7:]:
            status = rng.choice(["OFFLINE", "OFFLINE", "OFFLINE", "ONLINE"])
            statuses.append((len(statuses), device, time, status, time))
    inputs = {
        "device_orders": orders,
        "polling_events": polls,
        "connectivity_status": statuses,
    }
    return Tables(spark, write_tables(data_dir, **inputs))


def ingest_due_rows(job, tables: Tables, predicate) -> None:
    for feed in job.feeds:
        df = getattr(tables, feed)
        df.where(predicate(df)).coalesce(1).write.mode("append").parquet(
            f"{job.inbox}/{feed}"
        )
    job.catch_up()


@pytest.mark.parametrize("name", DATE_PARTITIONED_STREAMS)
def test_streams_handle_out_of_order_rows_spanning_weeks(spark, tmp_path, name):
    rng = random.Random(1)
    device_times = [
        (rng.randrange(60), START_DATE + timedelta(rng.randrange(40) / 2))
        for _ in range(400)
    ]
    tables = build_tables_at(spark, tmp_path, device_times)
    job = STREAMS[name](spark, f"{tmp_path}/in", f"{tmp_path}/job")
    for buckets in (range(5), range(5, 18), [18], [19]):
        ingest_due_rows(
            job, tables, lambda df: F.pmod(F.hash(df[0]), 20).isin(*buckets)
        )
    assert_matches_sql(
        job.result(), load_job_sql(JOBS[f"stream_{name}"]), tables.folder
    )


@pytest.mark.parametrize("name", DATE_PARTITIONED_STREAMS)
def test_batch_with_new_day_and_clock_reset_prunes_historical_partitions(
    spark, tmp_path, name
):
    days = [START_DATE + timedelta(days=day, hours=12) for day in range(61)]
    device_times = [(device, day) for device in range(3) for day in days] + [
        (0, datetime(2000, 1, 2))
    ]
    tables = build_tables_at(spark, tmp_path, device_times)
    job = STREAMS[name](spark, f"{tmp_path}/in", f"{tmp_path}/job")

    def is_historical(df):
        return df[2].cast("date").between("2024-01-01", "2024-02-29")

    ingest_due_rows(job, tables, is_historical)
    # Corrupt the partitions that should be pruned, so that reading any of them fails the batch.
    pruned_pattern = re.compile(r"stored_date=2024-(01-[123]|02-[01])")
    backups = {
        f: f.read_bytes()
        for f in tmp_path.rglob("*.parquet")
        if pruned_pattern.search(str(f))
    }
    for file in backups:
        file.write_bytes(b"spoiled on purpose")
    ingest_due_rows(job, tables, lambda df: ~is_historical(df))
    for file, content in backups.items():
        file.write_bytes(content)
    assert len(backups) >= 40
    assert_matches_sql(
        job.result(), load_job_sql(JOBS[f"stream_{name}"]), tables.folder
    )


def test_multi_step_backfill_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(2)
    device_times = [
        (rng.randrange(20), START_DATE + timedelta(rng.randrange(16) / 2))
        for _ in range(60)
    ]
    tables = build_tables_at(spark, tmp_path, device_times)
    backfill = DailyBackfill(Dataset.from_tables(tables), f"{tmp_path}/out")
    backfill.resume(dates_per_step=3)
    sql = load_job_sql(JOBS["report_daily_backfill"])
    assert_matches_sql(summarize_by_date(backfill.read()), sql, tables.folder)


def test_rows_redelivered_under_a_new_name_are_deduplicated(spark, odd, tmp_path):
    report = StoredReport(Store(spark, str(tmp_path)))
    dataset = Dataset.from_tables(odd)
    misdated_orders = dataset.orders.withColumn(
        "order_creation_time", F.expr("TIMESTAMP_NTZ '2020-01-01'")
    )
    report.apply("first", dataset._replace(orders=misdated_orders))
    report.apply("corrected", dataset)
    report.apply("logs again", dataset._replace(orders=dataset.orders.limit(0)))
    sql = load_job_sql(JOBS["stream_order_report"])
    assert_matches_sql(report.read().drop("merge_action"), sql, odd.folder)


def count_stored_rows(store_dir: Path) -> int:
    log_files = [
        *store_dir.glob("polling_events/**/*.parquet"),
        *store_dir.glob("connectivity*/**/*.parquet"),
    ]
    return sum(pq.read_metadata(file).num_rows for file in log_files)


def test_expiry_is_atomic_and_idempotent_and_frees_space(
    spark, odd, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError("stopped on purpose")

    store = Store(spark, str(tmp_path))
    logs = RetainedLogs(store)
    logs.append("all", odd.polls, odd.statuses)
    initial_count = count_stored_rows(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("dispatchlens.storage.store.write_whole_file", fail_commit)
        logs.expire(RETENTION_CUTOFF)
    assert logs.kept_rows(RETENTION_CUTOFF).count() == initial_count
    for cutoff in ("2024-03-09 23:30:00", RETENTION_CUTOFF, RETENTION_CUTOFF):
        logs.expire(cutoff)
    retained_df = logs.kept_rows(RETENTION_CUTOFF)
    assert_matches_sql(retained_df, load_job_sql(JOBS["log_retention"]), odd.folder)
    expired_count = store.read(EXPIRIES).agg(F.sum("expired")).first()[0]
    assert (
        count_stored_rows(tmp_path)
        == retained_df.count()
        == initial_count - expired_count
        < initial_count
    )


def test_expiry_lists_but_does_not_delete_partitions_from_previous_runs(
    spark, odd, tmp_path
):
    RetainedLogs(Store(spark, str(tmp_path))).append("all", odd.polls, odd.statuses)
    original_files = set(tmp_path.rglob("*.parquet"))
    reopened_store = Store(spark, str(tmp_path))
    RetainedLogs(reopened_store).expire(RETENTION_CUTOFF)
    assert original_files < set(tmp_path.rglob("*.parquet"))
    unused_dirs = {
        Path(directory).name for directory in reopened_store.unused_folders()
    }
    assert unused_dirs == {"stored_date=1969-12-31", "stored_date=2024-03-09"}
