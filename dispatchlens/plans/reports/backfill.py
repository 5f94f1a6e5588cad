"""Resumable report backfill that processes order dates in batches."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import (
    ANALYSIS_WINDOWS,
    OFFLINE,
    REPORT_COVERING_WINDOW,
    REPORT_WINDOWS,
    log_timeline,
)
from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import (
    DAY,
    UNDATED,
    TimeWindow,
    date_label,
    timestamp_literal,
)
from dispatchlens.operators.ranking import top_n_per_group
from dispatchlens.plans.reports.connectivity import Dataset, connectivity_report
from dispatchlens.plans.reports.layout import (
    POLL_AFTER,
    POLL_BEFORE,
    STATUS,
    DeclaredCodes,
    total_column,
)
from dispatchlens.plans.reports.stored import REPORT_VALUES, first_and_last_polls
from dispatchlens.sources.tables import ORDER_COLUMNS, Tables, ddl
from dispatchlens.storage.scratch import materialize, scratch_path
from dispatchlens.storage.store import Store, Table

DATES_PER_STEP = 31

_COMPLETED_DATES = Table("finished_dates", {"order_date": "string"})


class DailyBackfill:
    """A report table in ``folder``, partitioned by ``order_date``, with a completed-date ledger."""

    def __init__(self, dataset: Dataset, folder: str):
        self._dataset = dataset
        self._spark = dataset.orders.sparkSession
        self._table = f"{folder}/report"
        self._ledger = Store(self._spark, f"{folder}/ledger")

    def pending_dates(self) -> list[str]:
        """Return the order dates not yet completed, oldest first and ``undated`` last."""
        dates = self._dataset.orders.select(_order_date()).distinct()
        pending = dates.join(
            self._ledger.read(_COMPLETED_DATES), "order_date", "left_anti"
        )
        return sorted(row.order_date for row in pending.collect())

    def resume(self, dates_per_step: int = DATES_PER_STEP) -> None:
        """Build all pending dates, checkpointing progress after each batch."""
        pending = self.pending_dates()
        for start in range(0, len(pending), dates_per_step):
            self.build(pending[start : start + dates_per_step])

    def build(self, dates: Sequence[str]) -> None:
        """Write or overwrite the partitions for ``dates``, leaving other partitions untouched."""
        if not dates:
            return
        report = connectivity_report(
            self._inputs_for(dates), codes=DeclaredCodes((), ())
        )
        rebalanced = report.select("*", _order_date()).hint("rebalance", "order_date")
        writer = rebalanced.write.partitionBy("order_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._table
        )
        written_rows = self._stored().where(F.col("order_date").isin(*dates))
        completed = written_rows.select("order_date").distinct()
        ledger = self._ledger
        ledger.apply(
            "backfill",
            ledger.version,
            lambda: ledger.write(_COMPLETED_DATES, completed),
        )

    def read(self) -> DataFrame:
        """Return the report rows written so far."""
        if not self._ledger.has_rows(_COMPLETED_DATES):
            return self._spark.createDataFrame([], _schema())
        return self._stored()

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_schema()).parquet(self._table)

    def _inputs_for(self, dates: Sequence[str]) -> Dataset:
        """Return the orders for ``dates``, with the logs pruned to rows that can affect them.

        Outside the orders' windows, only a device's nearest rows matter. Those come from the
        daily summaries, so each batch scans only its own log dates instead of the full history.
        """
        orders, polls, statuses = self._dataset
        orders = orders.select(*ORDER_COLUMNS).where(_order_date().isin(*dates))
        day_window = TimeWindow(
            "day", REPORT_COVERING_WINDOW.start, DAY + REPORT_COVERING_WINDOW.end
        )
        day_filters = [
            day_window.holds(F.col("creation_time"), timestamp_literal(day))
            for day in dates
            if day != UNDATED
        ]
        in_window = reduce(operator.or_, day_filters, F.lit(False))
        polls, statuses = (
            stack([log.where(in_window), summary.where(~in_window)])
            for log, summary in zip((polls, statuses), self._daily_summaries)
        )
        return Dataset(orders, polls, statuses)

    @cached_property
    def _daily_summaries(self) -> list[DataFrame]:
        """The first poll, last poll and last status per device and date, shared across batches."""
        polls, statuses = (log_timeline(log).placed().rows for log in self._dataset[1:])
        dated_statuses = statuses.withColumn(
            "date", F.col("creation_time").cast("date")
        )
        latest_first = [F.desc("creation_time"), *({"seq"} & set(statuses.columns))]
        last_statuses = top_n_per_group(
            dated_statuses, ["device_id", "date"], latest_first, 1
        )
        summaries = first_and_last_polls(polls), last_statuses.select(statuses.columns)
        return run_concurrently(
            self._spark, *[partial(materialize, s, "daily") for s in summaries]
        )


def _order_date() -> Column:
    return date_label(F.col("order_creation_time")).alias("order_date")


def _schema() -> str:
    return ddl({**ORDER_COLUMNS, **REPORT_VALUES, "order_date": "string"})


def summarize_by_date(report: DataFrame) -> DataFrame:
    """Count orders, polls, nearest polls on other dates and offline orders per order date."""
    order_day = F.col("order_creation_time").cast("date")
    return report.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        *[
            F.sum(total_column(report_window.name)).alias(
                f"polls_{analysis_window.name}"
            )
            for report_window, analysis_window in zip(REPORT_WINDOWS, ANALYSIS_WINDOWS)
        ],
        F.count_if(F.col(POLL_BEFORE).cast("date") < order_day).alias(
            "poll_on_earlier_date"
        ),
        F.count_if(F.col(POLL_AFTER).cast("date") > order_day).alias(
            "poll_on_later_date"
        ),
        F.count_if(F.col(STATUS) == OFFLINE).alias("offline_orders"),
    )


def report_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the dates, resume from the ledger for the rest, and summarise the table."""
    dataset = Dataset.from_tables(Tables(spark, data_dir))
    folder = scratch_path(spark, "backfill")
    partial_run = DailyBackfill(dataset, folder)
    dates = partial_run.pending_dates()
    partial_run.build(dates[: len(dates) // 2])
    resumed_run = DailyBackfill(dataset, folder)
    resumed_run.resume()
    return summarize_by_date(resumed_run.read())
