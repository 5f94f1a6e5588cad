"""Normalize inputs to the report's conventions for consumers that join them to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import UNKNOWN
from dispatchlens.functions.columns import (
    fill_nulls_with_label,
    drop_index_column,
    fill_nulls_with_zero,
)
from dispatchlens.plans.reports.layout import STATUS, STATUS_TIME
from dispatchlens.sources.tables import Tables


def orders_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported orders without the index column."""
    return drop_index_column(Tables(spark, data_dir).exported_orders)


def zero_filled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the legacy layout, with timestamps as strings and nulls filled with 0."""
    return fill_nulls_with_zero(Tables(spark, data_dir).orders)


def labelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status log with null statuses replaced by ``UNKNOWN``."""
    return Tables(spark, data_dir).statuses.select(
        "seq",
        "device_id",
        "creation_time",
        fill_nulls_with_label(F.col("status"), UNKNOWN).alias("status"),
    )


def statuses_under_report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the status log columns used by the report and rename them to match its schema."""
    statuses = Tables(spark, data_dir).statuses
    return statuses.select(
        "seq", "device_id", "creation_time", "status"
    ).withColumnsRenamed({"creation_time": STATUS_TIME, "status": STATUS})
