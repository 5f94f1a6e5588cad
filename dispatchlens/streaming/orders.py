"""Streaming jobs that maintain per-order results from the order and log feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import REPORT_COVERING_WINDOW, log_timeline, order_timeline
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import MINUTE, TimeWindow, duration
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Probe
from dispatchlens.plans.reports.connectivity import Dataset
from dispatchlens.plans.reports.stored import (
    ORDERS,
    POLL_TIMES,
    TOTALS,
    StoredReport,
    first_and_last_polls,
    merged_totals,
    filter_new_polls,
    union_with_history,
)
from dispatchlens.sources.tables import ORDER_COLUMNS, POLL_COLUMNS, Tables
from dispatchlens.storage.merging import build_date_filter
from dispatchlens.storage.scratch import materialize
from dispatchlens.storage.store import Table
from dispatchlens.streaming.job import StreamJob, select_feed, replay

ALLOWED_LATENESS = 10 * MINUTE

LATE_POLLS = Table("late_polls", POLL_COLUMNS)
ORDER_COUNTS = Table(
    "order_counts",
    {**ORDER_COLUMNS, **dict.fromkeys(TOTALS, "bigint")},
    key=["order_id", "order_creation_time"],
    dated_by="order_creation_time",
)


class OrderReport(StreamJob):
    """Maintains the per-order report, applying log rows no matter how late they arrive."""

    feeds = ("orders", "polls", "statuses")

    def merge(self, batch: DataFrame) -> None:
        # Each use of the batch rescans every feed's files, so materialize the small feeds once.
        small_feeds = materialize(
            batch.where(F.col("feed") != "polls"), "orders-and-statuses"
        )
        orders = select_feed(small_feeds, "orders")
        statuses = select_feed(small_feeds, "statuses")
        StoredReport(self.store).merge(
            Dataset(orders, select_feed(batch, "polls"), statuses)
        )

    def result(self) -> DataFrame:
        return StoredReport(self.store).read().drop("merge_action")


class OrderPollCounts(StreamJob):
    """Maintains each order's window counts over the polls that reached the collector on time.

    Lateness compares a poll's received and creation times rather than using a watermark, so one
    device's clock skew cannot exclude other devices' polls. Late polls go to a separate table.
    """

    feeds = ("orders", "polls")

    def merge(self, batch: DataFrame) -> None:
        store = self.store
        is_late = F.col("received_time") > F.col("creation_time") + duration(
            ALLOWED_LATENESS
        )
        # Each use of the batch rescans every feed's files, so materialize the small inputs once.
        small_inputs = materialize(
            batch.where((F.col("feed") != "polls") | is_late), "orders-and-late"
        )
        on_time_polls = (
            log_timeline(select_feed(batch, "polls").where(~is_late)).placed().rows
        )
        bounds = first_and_last_polls(on_time_polls)
        if store.has_rows(POLL_TIMES):
            # Bounds are only used to look up stored rows, so the first batch never computes them.
            bounds = materialize(bounds, "poll-bounds")
        orders, polls, _ = store.write_all(
            (ORDERS, select_feed(small_inputs, "orders")),
            (POLL_TIMES, filter_new_polls(store, on_time_polls, bounds)),
            (LATE_POLLS, select_feed(small_inputs, "polls")),
        )
        store.write(ORDER_COUNTS, self._changed_counts(orders, polls, bounds))

    def _changed_counts(
        self, orders: DataFrame, polls: DataFrame, bounds: DataFrame
    ) -> DataFrame:
        """Return counts for new ``orders`` and for stored orders affected by new ``polls``.

        The daily ``bounds`` cover the same devices and dates as the full set of polls.
        """
        snapshot = self.store.published()
        inverse_window = TimeWindow(
            "orders", -REPORT_COVERING_WINDOW.end, -REPORT_COVERING_WINDOW.start
        )
        existing_counts = snapshot.read(
            ORDER_COUNTS, build_date_filter(bounds, "creation_time", inverse_window)
        )
        device_ids = bounds.select("device_id").distinct()
        anchors = stack(
            [
                orders,
                lookup_join(existing_counts, device_ids, ["device_id"], "left_semi"),
            ]
        )
        history = snapshot.read(
            POLL_TIMES,
            build_date_filter(orders, "order_creation_time", REPORT_COVERING_WINDOW),
        )
        probe = Probe(
            order_timeline(anchors),
            log_timeline(union_with_history(polls, history, orders)),
        )
        totals = merged_totals(probe)
        is_changed = F.array(*totals.values()) != F.array(*TOTALS)
        return probe.attach({**totals, "is_changed": is_changed}).where("is_changed")

    def result(self) -> DataFrame:
        return self.store.read(ORDER_COUNTS).select("order_id", *TOTALS)


def stream_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders, polls and statuses through ``OrderReport`` and return the final report."""
    return replay(OrderReport, Tables(spark, data_dir))


def stream_order_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and polls through ``OrderPollCounts`` and return the final counts."""
    return replay(OrderPollCounts, Tables(spark, data_dir))
