"""Poll counts for user-defined windows from a configuration table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, order_timeline, poll_failed
from dispatchlens.operators.interval import window_totals
from dispatchlens.sources.tables import Tables


def report_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and error-free poll counts, with one row per order and configured window."""
    tables = Tables(spark, data_dir)
    measures = {"polls": F.lit(1), "polls_without_error": ~poll_failed()}
    totals = window_totals(
        order_timeline(tables.orders),
        log_timeline(tables.polls),
        tables.report_windows.select("window_name", "start_seconds", "end_seconds"),
        measures,
    )
    return totals.select("order_id", "window_name", *measures)
