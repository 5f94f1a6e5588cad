"""A persisted report, updated incrementally with new orders and late-arriving log rows.

Every report value is mergeable: counts are summed, and the nearer poll or more recent status is
kept. Updating a stored order therefore needs only the new log rows, and each of those can affect
only orders between its device's adjacent log rows. Stored logs are read only around new orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import (
    REPORT_COVERING_WINDOW,
    REPORT_WINDOWS,
    log_timeline,
    order_timeline,
    status_timeline,
)
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import duration
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.ranking import top_n_per_group
from dispatchlens.plans.deliveries import DELIVERY_CUTOFF, split_deliveries
from dispatchlens.plans.reports.connectivity import Dataset, nearest_columns
from dispatchlens.plans.reports.layout import (
    POLL_AFTER,
    POLL_BEFORE,
    STATUS,
    STATUS_TIME,
    total_column,
)
from dispatchlens.sources.tables import ORDER_COLUMNS, TIME, Tables
from dispatchlens.storage.calendars import DeviceDateIndex, get_device_dates
from dispatchlens.storage.merging import build_date_filter
from dispatchlens.storage.scratch import materialize, scratch_path
from dispatchlens.storage.store import Store, Table

TOTALS = [total_column(window.name) for window in REPORT_WINDOWS]
REPORT_VALUES = {
    **dict.fromkeys(TOTALS, "bigint"),
    POLL_BEFORE: TIME,
    POLL_AFTER: TIME,
    STATUS_TIME: TIME,
    STATUS: "string",
}

_DEVICE_TIME_COLUMNS = {"device_id": "bigint", "creation_time": TIME}
_METADATA_COLUMNS = {
    "status_seq": "bigint",
    "inserted_in": "bigint",
    "changed_in": "bigint",
}

ORDERS = Table("orders", ORDER_COLUMNS)
POLL_TIMES = Table(
    "poll_times", {"seq": "bigint", **_DEVICE_TIME_COLUMNS}, dated_by="creation_time"
)
_DAILY_BOUNDS = Table(
    "first_and_last_polls", _DEVICE_TIME_COLUMNS, dated_by="creation_time"
)
_STATUSES = Table(
    "statuses", {**POLL_TIMES.columns, "status": "string"}, dated_by="creation_time"
)
_REPORT = Table(
    "report",
    {**ORDER_COLUMNS, **REPORT_VALUES, **_METADATA_COLUMNS},
    key=["order_id", "order_creation_time"],
    dated_by="order_creation_time",
)
_POLL_DATES, _STATUS_DATES, _ORDER_DATES = map(
    DeviceDateIndex, (_DAILY_BOUNDS, _STATUSES, _REPORT)
)


def first_and_last_polls(polls: DataFrame) -> DataFrame:
    """Return the first and last poll time per device and date.

    These are sufficient for nearest-poll lookups on dates outside an order's windows.
    """
    bounds = F.array_distinct(F.array(F.min("creation_time"), F.max("creation_time")))
    return (
        polls.groupBy("device_id", F.col("creation_time").cast("date").alias("date"))
        .agg(bounds.alias("bounds"))
        .select("device_id", F.explode("bounds").alias("creation_time"))
    )


def filter_new_polls(
    store: Store, polls: DataFrame, bounds: DataFrame | None = None
) -> DataFrame:
    """Return the ``polls`` that have a device and timestamp and are not yet in ``POLL_TIMES``.

    This deduplicates redelivered rows. Pass their ``first_and_last_polls`` as ``bounds`` to avoid
    scanning ``polls`` to build the date filter.
    """
    polls = log_timeline(polls).placed().rows
    stored = store.read(
        POLL_TIMES,
        build_date_filter(polls if bounds is None else bounds, "creation_time"),
    )
    return polls.join(stored, list(POLL_TIMES.columns), "left_anti")


def union_with_history(
    new_logs: DataFrame, stored_logs: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union new log rows, flagged ``is_new``, with stored rows for the devices in ``orders``."""
    devices = orders.select("device_id").distinct()
    history = lookup_join(stored_logs, devices, ["device_id"], "left_semi")
    return stack([new_logs.withColumn("is_new", F.lit(True)), history])


def merged_totals(probe: Probe) -> dict[str, Column]:
    """Add new poll counts to the stored totals, or count all polls where no total is stored.

    ``probe`` must be built on polls returned by ``union_with_history``.
    """
    delta, full = (
        probe.totals(measure, REPORT_WINDOWS) for measure in (F.col("is_new"), F.lit(1))
    )
    return {
        total_col: F.coalesce(F.col(total_col) + delta[window.name], full[window.name])
        for total_col, window in zip(TOTALS, REPORT_WINDOWS)
    }


class StoredReport:
    """Persisted totals, nearest polls and status per order, along with their source logs."""

    def __init__(self, store: Store):
        self._store = store

    def apply(self, name: str, delivery: Dataset) -> None:
        """Merge a delivery atomically. Reapplying the same ``name`` is a no-op."""
        self._store.apply(name, 0, lambda: self.merge(delivery))

    def merge(self, delivery: Dataset) -> None:
        """Upsert a delivery by ``order_id``, as part of one of the store's batches."""
        store = self._store
        (orders, statuses), (polls, bounds) = run_concurrently(
            store.spark,
            lambda: store.write_all(
                (ORDERS, delivery.orders),
                (_STATUSES, log_timeline(delivery.statuses).placed().rows),
            ),
            lambda: self._add_polls(delivery.polls),
        )
        batch = Dataset(orders, polls, statuses)
        version = store.version
        run_concurrently(
            store.spark,
            lambda: store.write(
                _REPORT,
                _compute_changed_rows(self._affected_by(batch, bounds), version),
            ),
            lambda: _POLL_DATES.record(store, bounds),
            lambda: _STATUS_DATES.record(store, batch.statuses),
            lambda: _ORDER_DATES.record(store, batch.orders),
        )

    def read(self) -> DataFrame:
        """Return the current report with each row's ``merge_action`` from the latest delivery."""
        latest_version = self._store.version
        action = (
            F.when(F.col("inserted_in") == latest_version, "inserted")
            .when(F.col("changed_in") == latest_version, "updated")
            .otherwise("unchanged")
        )
        # An order redelivered with a different timestamp leaves a stale row under its old date.
        report = top_n_per_group(
            self._store.read(_REPORT), ["order_id"], [F.desc("inserted_in")], 1
        )
        return report.select("order_id", *REPORT_VALUES, action.alias("merge_action"))

    def _add_polls(self, incoming_polls: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store a delivery's unseen polls and its daily bounds, and return both.

        The bounds have the polls' devices, dates and earliest times, so lookups read them instead.
        """
        store = self._store
        if not store.has_rows(POLL_TIMES):
            # The initial load needs no date filter, and the stored copy is cheaper to read.
            polls = store.write(POLL_TIMES, filter_new_polls(store, incoming_polls))
            return polls, store.write(_DAILY_BOUNDS, first_and_last_polls(polls))
        valid_polls = log_timeline(incoming_polls).placed().rows
        bounds = store.write(_DAILY_BOUNDS, first_and_last_polls(valid_polls))
        return (
            store.write(POLL_TIMES, filter_new_polls(store, incoming_polls, bounds)),
            bounds,
        )

    def _affected_by(self, batch: Dataset, new_bounds: DataFrame) -> Dataset:
        """Return the new orders, the report rows that may change, and the log rows they need.

        For dates outside every new order's windows, only the first and last polls are read.
        """
        snapshot = self._store.published()
        order_dates = get_device_dates(batch.orders, "order_creation_time")
        poll_ranges = _POLL_DATES.reach(
            snapshot, get_device_dates(new_bounds, "creation_time")
        )
        status_ranges = _STATUS_DATES.reach(
            snapshot, get_device_dates(batch.statuses, "creation_time")
        )
        ranges = poll_ranges.select("device_id", "previous", "next")
        ranges = ranges.union(status_ranges.select("device_id", "date", "next"))
        date_filter = build_date_filter(
            batch.orders, "order_creation_time", REPORT_COVERING_WINDOW
        )

        def read_affected_orders() -> DataFrame:
            stored = _ORDER_DATES.between(snapshot, ranges).join(
                batch.orders, "order_id", "left_anti"
            )
            return _filter_affected_orders(stored, new_bounds, batch.statuses)

        def materialize_lookup(df: DataFrame) -> DataFrame:
            # A sweep reads its input several times, and would repeat the lookup's joins each time.
            return materialize(df, "looked-up") if snapshot.has_rows(_REPORT) else df

        orders, window_polls, bounds, statuses = run_concurrently(
            snapshot.spark,
            lambda: materialize_lookup(read_affected_orders()),
            lambda: snapshot.read(POLL_TIMES, date_filter),
            lambda: materialize_lookup(_POLL_DATES.around(snapshot, order_dates)),
            lambda: materialize_lookup(
                _STATUS_DATES.around(snapshot, order_dates, last="date")
            ),
        )
        boundary_polls = bounds.where(~date_filter(F.col("creation_time").cast("date")))
        return Dataset(
            stack([batch.orders, orders]),
            union_with_history(
                batch.polls, stack([window_polls, boundary_polls]), batch.orders
            ),
            stack([batch.statuses, statuses]),
        )


def _filter_affected_orders(
    stored: DataFrame, polls: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Exclude orders whose windows and next poll precede their device's earliest new log row."""
    earliest_times = (
        polls.select(*_DEVICE_TIME_COLUMNS)
        .union(statuses.select(*_DEVICE_TIME_COLUMNS))
        .groupBy("device_id")
        .agg(F.min("creation_time").alias("_earliest"))
    )
    cutoff = F.greatest(
        POLL_AFTER, F.col("order_creation_time") + duration(REPORT_COVERING_WINDOW.end)
    )
    may_change = F.col(POLL_AFTER).isNull() | (F.col("_earliest") <= cutoff)
    return lookup_join(
        stored, earliest_times, ["device_id"], "left_semi", where=may_change
    )


def _compute_changed_rows(affected: Dataset, version: int) -> DataFrame:
    """Return the report rows to insert or update, with their merged values."""
    probe = Probe(order_timeline(affected.orders), log_timeline(affected.polls))
    status = probe.state_in(status_timeline(affected.statuses))
    candidates = {**nearest_columns(probe, status), "status_seq": status["seq"]}

    def recency_key(time: Column, seq: Column) -> Column:
        return F.struct(time.alias("time"), F.bitwise_not(seq).alias("tie"))

    stored_key = recency_key(F.col(STATUS_TIME), F.col("status_seq"))
    keep_stored_status = stored_key > recency_key(
        candidates[STATUS_TIME], candidates["status_seq"]
    )
    merged = {
        **merged_totals(probe),
        POLL_BEFORE: F.greatest(POLL_BEFORE, candidates[POLL_BEFORE]),
        POLL_AFTER: F.least(POLL_AFTER, candidates[POLL_AFTER]),
        **{
            name: F.when(keep_stored_status, F.col(name)).otherwise(candidates[name])
            for name in (STATUS_TIME, STATUS, "status_seq")
        },
    }
    values_changed = F.struct(*[merged[n].alias(n) for n in REPORT_VALUES]) != F.struct(
        *REPORT_VALUES
    )
    metadata = {
        "inserted_in": F.coalesce("inserted_in", F.lit(version)),
        "changed_in": F.when(values_changed, version).otherwise(F.col("changed_in")),
        "is_changed": values_changed
        | ~merged["status_seq"].eqNullSafe(F.col("status_seq")),
    }
    return probe.attach({**merged, **metadata}).where("is_changed")


def report_late_log_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DELIVERY_CUTOFF
) -> DataFrame:
    """Store the report as of ``cutoff``, upsert the data that arrived later, and return it."""
    report = StoredReport(Store(spark, scratch_path(spark, "stored-report")))
    dataset = Dataset.from_tables(Tables(spark, data_dir))
    inputs = [split_deliveries(df, cutoff) for df in dataset]
    for name, delivery in zip(("before-cutoff", "after-cutoff"), zip(*inputs)):
        report.apply(name, Dataset(*delivery))
    return report.read()
