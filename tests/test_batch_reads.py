"""Test that batch merges limit input scans and handle edge-case batches correctly."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.plans.deliveries import split_deliveries
from dispatchlens.plans.reports.connectivity import Dataset
from dispatchlens.plans.reports.stored import POLL_TIMES, StoredReport
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.store import Store
from dispatchlens.streaming.orders import LATE_POLLS, OrderPollCounts, OrderReport
from tests.compare import assert_same_rows
from tests.made_up import write_tables


def at(minutes: int) -> datetime:
    """Return a timestamp offset by ``minutes`` from midnight on a fixed date."""
    return datetime(2024, 5, 2) + timedelta(minutes=minutes)


def make_poll_row(
    seq: int, device_id: int | None, event_time: datetime | None, delay_minutes: int = 0
) -> tuple:
    return (
        seq,
        device_id,
        event_time,
        200,
        None,
        (event_time or at(0)) + timedelta(minutes=delay_minutes),
    )


# Synthetic data: null device IDs and timestamps, duplicate IDs, an empty batch and missing feeds.
EDGE_CASE_BATCHES = [
    {
        "device_orders": [(1, 1, at(-1), 0), (2, None, at(0), 0), (3, 1, None, 0)],
        "polling_events": [
            *[make_poll_row(1, 1, at(-2))] * 2,
            make_poll_row(2, None, at(0)),
            make_poll_row(3, 1, None),
        ],
        "connectivity_status": [
            (1, 1, at(-5), "ONLINE", at(0)),
            (2, None, at(-1), "X", at(0)),
        ],
    },
    {},
    {"device_orders": [(4, 2, at(30), 0)] * 2},
    {
        "polling_events": [
            make_poll_row(1, 1, at(-2)),
            make_poll_row(4, 1, at(1)),
            *[make_poll_row(5, 2, at(9), 11)] * 2,
        ]
    },
    {
        "device_orders": [(5, 1, at(3_000), 0)],
        "polling_events": [
            make_poll_row(1, 1, at(-2)),
            make_poll_row(6, 2, at(-600)),
            make_poll_row(7, 2, at(-20)),
        ],
        "connectivity_status": [
            (3, 1, at(-3), None, at(0)),
            (4, 1, None, "OFFLINE", at(0)),
        ],
    },
]
EXPECTED_EDGE_CASE_REPORT = [
    (1, 2, 1, 2, at(-2), at(1), at(-3), "UNKNOWN"),
    (2, 0, 0, 0, None, None, None, "UNKNOWN"),
    (3, 0, 0, 0, None, None, None, "UNKNOWN"),
    (4, 0, 0, 3, at(9), None, None, "UNKNOWN"),
    (5, 0, 0, 0, at(1), None, at(-3), "UNKNOWN"),
]


def run_micro_batch(job, tables: Tables | Dataset) -> int:
    """Process ``tables`` as one micro-batch and return the number of input rows read."""
    for feed in job.feeds:
        getattr(tables, feed).write.mode("append").parquet(f"{job.inbox}/{feed}")
    query = job.start()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def run_edge_case_batches(spark, job_type, folder: Path):
    job = job_type(spark, f"{folder}/in", f"{folder}/job")
    for batch in EDGE_CASE_BATCHES:
        run_micro_batch(job, Tables(spark, write_tables(folder, **batch)))
    return job


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments ``read_counter`` each time a row is read."""

    @F.udf("boolean")
    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(count_read.asNondeterministic()())


@pytest.fixture
def deliveries(odd) -> list[Dataset]:
    return [
        Dataset(*dfs) for dfs in zip(*map(split_deliveries, Dataset.from_tables(odd)))
    ]


@pytest.mark.parametrize("job_type", [OrderReport, OrderPollCounts])
def test_reads_first_batch_twice_and_later_batch_three_times(
    spark, odd, tmp_path, job_type
):
    job = job_type(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    row_count = sum(getattr(odd, feed).count() for feed in job.feeds)
    assert run_micro_batch(job, odd) == 2 * row_count
    assert run_micro_batch(job, odd) == 3 * row_count


def test_sweep_does_not_repeat_date_index_lookups(
    spark, deliveries, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    original_write = store.write
    input_files_by_table = {}

    def record_input_files(table, df: DataFrame) -> DataFrame:
        input_files_by_table[table.name] = df.inputFiles()
        return original_write(table, df)

    StoredReport(store).apply("first", deliveries[0])
    monkeypatch.setattr(store, "write", record_input_files)
    StoredReport(store).apply("second", deliveries[1])
    assert any("/poll_times/" in file for file in input_files_by_table["report"])
    assert not any("_dates/" in file for file in input_files_by_table["report"])


def test_lookups_do_not_scan_new_polls(spark, deliveries, tmp_path, monkeypatch):
    store, (first, second) = Store(spark, str(tmp_path)), deliveries
    original_write = store.write
    read_counter = spark.sparkContext.accumulator(0)

    def count_poll_reads(table, df: DataFrame) -> DataFrame:
        written_df = original_write(table, df)
        return (
            with_read_counter(written_df, read_counter)
            if table is POLL_TIMES
            else written_df
        )

    StoredReport(store).apply("first", first)
    monkeypatch.setattr(store, "write", count_poll_reads)
    StoredReport(store).apply(
        "second", second._replace(polls=with_read_counter(second.polls, read_counter))
    )
    # One scan each for the summary, the write, hot-key detection and the sweep.
    assert 0 < read_counter.value <= 4 * second.polls.count()


def test_poll_counts_scan_new_polls_once(spark, deliveries, tmp_path, monkeypatch):
    job = OrderPollCounts(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    original_write, scan_counts = job.store.write, {}

    def record_scan_count(table, df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scan_counts[table.name] = plan.count("Relation [seq#")
        return original_write(table, df)

    run_micro_batch(job, deliveries[0])
    monkeypatch.setattr(job.store, "write", record_scan_count)
    run_micro_batch(job, deliveries[1])
    # One scan reads the new polls; the other reads stored polls near new orders.
    assert scan_counts["order_counts"] == 2


def test_streaming_counts_handle_edge_case_batches(spark, tmp_path):
    job = run_edge_case_batches(spark, OrderPollCounts, tmp_path)
    orders_without_polls = [(order_id, 0, 0, 0) for order_id in (2, 3, 5)]
    assert_same_rows(job.result(), [(1, 2, 1, 2), (4, 0, 0, 1), *orders_without_polls])
    assert_same_rows(job.store.read(LATE_POLLS), [make_poll_row(5, 2, at(9), 11)] * 2)


def test_streaming_report_handles_edge_case_batches(spark, tmp_path):
    assert_same_rows(
        run_edge_case_batches(spark, OrderReport, tmp_path).result(),
        EXPECTED_EDGE_CASE_REPORT,
    )


def test_edge_case_deliveries_update_only_changed_orders(spark, tmp_path):
    report = StoredReport(Store(spark, f"{tmp_path}/store"))

    def assert_merge_actions(*actions: str) -> None:
        assert_same_rows(
            report.read(),
            [(*row, action) for row, action in zip(EXPECTED_EDGE_CASE_REPORT, actions)],
        )

    def apply_delivery(name: str, **tables: list[tuple]) -> None:
        report.apply(
            name, Dataset.from_tables(Tables(spark, write_tables(tmp_path, **tables)))
        )

    for batch_id, batch in enumerate(EDGE_CASE_BATCHES):
        apply_delivery(str(batch_id), **batch)
    assert_merge_actions("updated", "unchanged", "unchanged", "updated", "inserted")
    polls = [
        row for batch in EDGE_CASE_BATCHES for row in batch.get("polling_events", [])
    ]
    apply_delivery("all polls again", polling_events=polls)
    assert_merge_actions(*["unchanged"] * len(EXPECTED_EDGE_CASE_REPORT))
