"""Stored tables stay correct after failures, replays and out-of-order arrival."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dispatchlens.catalog import JOBS, STREAMS
from dispatchlens.plain_sql import load_job_sql
from dispatchlens.plans.deliveries import split_deliveries
from dispatchlens.plans.quality.poll_log import (
    MERGED_POLLS,
    merge_polls,
    poll_log_merge,
)
from dispatchlens.plans.reports.backfill import DailyBackfill
from dispatchlens.plans.reports.connectivity import Dataset
from dispatchlens.plans.reports.stored import StoredReport, report_late_log_upsert
from dispatchlens.storage.scratch import materialize
from dispatchlens.storage.store import Store, Table
from dispatchlens.streaming.devices import DeviceState, stream_device_state
from dispatchlens.streaming.orders import LATE_POLLS, OrderPollCounts
from dispatchlens.streaming.polls import REJECTED_POLLS, PollDedup, ProviderHealth
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import frame

KEYED_TABLE = Table("pairs", {"key": "string", "value": "int"}, key=["key"])
LOG_TABLE = Table("log", KEYED_TABLE.columns)


def make_key_value_df(spark, *rows):
    return frame(spark, list(rows), "key string, value int")


@pytest.fixture
def failing_publication(monkeypatch):
    """Return a callable that makes batches fail at commit; revert with ``monkeypatch.undo``."""

    def fail_commit(*_):
        raise InterruptedError("stopped on purpose")

    return lambda: monkeypatch.setattr(
        "dispatchlens.storage.store.write_whole_file", fail_commit
    )


def test_materialize_writes_to_the_checkpoint_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_store_upserts_and_deletes_keys_across_compactions(spark, tmp_path):
    store = Store(spark, str(tmp_path), parts_per_merge=2)
    expected = {}
    for batch_id, (delete_key, upsert_key) in enumerate(
        zip(["x", "x", "a", None, "c"], ["a", None, *"bac"])
    ):

        def write_batch():
            deletes = make_key_value_df(spark, (delete_key, None))
            store.write(
                LOG_TABLE,
                store.write(
                    KEYED_TABLE,
                    make_key_value_df(spark, (upsert_key, batch_id)),
                    deletes,
                ),
            )

        assert store.apply("test", batch_id, write_batch)
        expected.pop(delete_key, None)
        expected[upsert_key] = batch_id
        assert_same_rows(store.read(KEYED_TABLE), list(expected.items()))
    assert not store.apply("test", 2, pytest.fail)
    log = Store(spark, str(tmp_path)).read(LOG_TABLE)
    assert log.count() == 5
    active_dirs = {Path(file).parent.name for file in log.inputFiles()}
    unused_dirs = {Path(directory).name for directory in store.unused_folders()}
    assert len(active_dirs) == 2 and unused_dirs and not active_dirs & unused_dirs


def test_poll_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    store = Store(spark, str(tmp_path))
    early, late = split_deliveries(odd.polls)
    for name, delivery in [("late", late), ("early", early), ("late", late)]:
        merge_polls(store, name, delivery)
    assert_matches_sql(
        store.read(MERGED_POLLS), load_job_sql(poll_log_merge), odd.folder
    )


def test_failed_merge_preserves_the_previous_report(
    spark, odd, tmp_path, failing_publication, monkeypatch
):
    first, second = map(
        Dataset._make, zip(*map(split_deliveries, Dataset.from_tables(odd)))
    )
    report = StoredReport(Store(spark, str(tmp_path)))
    report.apply("first", first)
    committed_rows = report.read().collect()
    failing_publication()
    with pytest.raises(InterruptedError):
        report.apply("second", second)
    monkeypatch.undo()
    report = StoredReport(Store(spark, str(tmp_path)))
    assert_same_rows(report.read(), committed_rows)
    for name, delivery in [("second", second), ("second", second), ("first", first)]:
        report.apply(name, delivery)
    assert_matches_sql(report.read(), load_job_sql(report_late_log_upsert), odd.folder)


def test_backfill_resumes_and_rebuilds_individual_partitions(odd, tmp_path):
    def list_report_files() -> set[Path]:
        return set((tmp_path / "report").rglob("*.parquet"))

    DailyBackfill(Dataset.from_tables(odd), str(tmp_path)).build(["undated"])
    undated_files = list_report_files()
    backfill = DailyBackfill(Dataset.from_tables(odd), str(tmp_path))
    assert backfill.pending_dates() == [
        "1970-01-01",
        "2024-03-09",
        "2024-03-10",
        "2024-03-12",
    ]
    backfill.resume()
    all_files = list_report_files()
    rows = backfill.read().collect()
    assert undated_files < all_files and len(rows) == odd.orders.count()
    backfill.build(["2024-03-10"])
    assert {file.parent.name for file in all_files ^ list_report_files()} == {
        "order_date=2024-03-10"
    }
    assert_same_rows(backfill.read(), rows)
    assert backfill.pending_dates() == []


def write_feed_batch(
    tables, feeds, input_dir: Path, part: int = 0, parts: int = 1
) -> None:
    """Hash each feed into ``parts`` buckets and append bucket ``part`` to the input directory."""
    for feed in feeds:
        df = getattr(tables, feed)
        batch_df = df.where(F.pmod(F.hash(df[0]), parts) == part)
        batch_df.write.mode("append").parquet(str(input_dir / feed))


@pytest.mark.parametrize("name", [name for name, job in STREAMS.items() if job.feeds])
def test_streams_do_not_depend_on_order_or_batching(spark, odd, tmp_path, name):
    job_type = STREAMS[name]
    for part in range(3):
        write_feed_batch(odd, job_type.feeds, tmp_path / "in", part, parts=3)
    static_tables = {"devices": odd.devices} if job_type is ProviderHealth else {}
    job = job_type(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "job"),
        files_per_batch=1,
        **static_tables,
    )
    job.catch_up()
    assert job.store.version == 3
    assert_matches_sql(job.result(), load_job_sql(JOBS[f"stream_{name}"]), odd.folder)


def test_batch_that_fails_before_commit_is_reprocessed(
    spark, odd, tmp_path, failing_publication, monkeypatch
):
    write_feed_batch(odd, PollDedup.feeds, tmp_path / "in")
    job = PollDedup(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    failing_publication()
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    monkeypatch.undo()
    assert job.result().isEmpty()
    job.catch_up()
    assert_matches_sql(
        job.result(), load_job_sql(JOBS["stream_poll_dedup"]), odd.folder
    )
    rejected = odd.polls.where("device_id IS NULL OR creation_time IS NULL")
    assert_same_rows(job.store.read(REJECTED_POLLS), rejected)


def test_batch_that_fails_after_commit_is_not_applied_twice(
    spark, odd, tmp_path, monkeypatch
):
    job = DeviceState(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    original_apply = job.store.apply

    def apply_then_fail(*args):
        original_apply(*args)
        raise InterruptedError("stopped on purpose")

    write_feed_batch(odd, job.feeds, tmp_path / "in", 0, parts=2)
    monkeypatch.setattr(job.store, "apply", apply_then_fail)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    monkeypatch.undo()
    write_feed_batch(odd, job.feeds, tmp_path / "in", 1, parts=2)
    job.catch_up()
    assert job.store.version == 2
    assert_matches_sql(job.result(), load_job_sql(stream_device_state), odd.folder)


def test_late_polls_are_routed_to_a_side_table(spark, odd, tmp_path):
    write_feed_batch(odd, OrderPollCounts.feeds, tmp_path / "in")
    job = OrderPollCounts(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    job.catch_up()
    late_polls = odd.polls.where("received_time - creation_time > INTERVAL 10 MINUTES")
    assert_same_rows(job.store.read(LATE_POLLS), late_polls)


def test_file_with_old_modification_time_is_still_read(spark, odd, tmp_path):
    job = PollDedup(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    write_feed_batch(odd, job.feeds, tmp_path / "in", 0, parts=2)
    job.catch_up()
    write_feed_batch(odd, job.feeds, tmp_path / "in", 1, parts=2)
    for file in (tmp_path / "in").rglob("*.parquet"):
        os.utime(file, (10**9, 10**9))
    job.catch_up()
    assert_matches_sql(
        job.result(), load_job_sql(JOBS["stream_poll_dedup"]), odd.folder
    )
