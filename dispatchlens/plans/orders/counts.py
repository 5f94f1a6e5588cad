"""Poll counts around each order, including duplicates and excluding null device ids and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    REPORT_COVERING_WINDOW,
    REPORT_WINDOWS,
    error_label,
    log_timeline,
    order_timeline,
    poll_failed,
)
from dispatchlens.functions.time import MINUTE, duration, time_offset
from dispatchlens.operators.interval import category_counts
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import (
    BOUNDARY,
    JUST_AFTER,
    JUST_BEFORE,
    Boundary,
    Probe,
)
from dispatchlens.operators.sweep import NextTime, SumAfter, SumBefore
from dispatchlens.plans.reports.layout import total_column
from dispatchlens.sources.tables import Tables


def poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls in the three minutes before, three minutes after and hour before each order."""
    tables = Tables(spark, data_dir)
    probe = Probe(order_timeline(tables.orders), log_timeline(tables.polls))
    totals = probe.totals(F.lit(1), REPORT_WINDOWS)
    columns = {total_column(name): total for name, total in totals.items()}
    return probe.attach(columns).select("order_id", *columns)


def count_polls_by_code(
    orders: DataFrame, polls: DataFrame, code_column: str
) -> DataFrame:
    """Count polls per order, report window and ``code_column`` value, omitting zero counts."""
    counts = category_counts(
        order_timeline(orders), log_timeline(polls), REPORT_WINDOWS, [code_column]
    )
    counts_by_window = F.map_from_arrays(
        F.lit([window.name for window in REPORT_WINDOWS]), "counts"
    )
    return (
        counts.select(
            "order_id",
            code_column,
            F.explode(counts_by_window).alias("window_name", "polls"),
        )
        .where(F.col("polls") > 0)
        .select("order_id", "window_name", code_column, "polls")
    )


def poll_status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's polls by window and HTTP status code, excluding null status codes."""
    tables = Tables(spark, data_dir)
    polls_with_code = tables.polls.where(F.col("status_code").isNotNull())
    return count_polls_by_code(tables.orders, polls_with_code, "status_code")


def poll_error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's polls by window and error code, labelling error-free polls ``WITHOUT_ERR``."""
    tables = Tables(spark, data_dir)
    labelled_polls = tables.polls.withColumn("error_code", error_label())
    return count_polls_by_code(tables.orders, labelled_polls, "error_code")


def order_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device's polls before and after each order, with its first and last poll offsets."""
    tables = Tables(spark, data_dir)
    probe = Probe(order_timeline(tables.orders), log_timeline(tables.polls))
    count_columns = {
        "polls_before": probe.read(SumBefore(F.lit(1)), JUST_AFTER),
        "polls_after": probe.read(SumAfter(F.lit(1)), JUST_BEFORE),
    }
    device_stats = tables.polls.groupBy("device_id").agg(
        F.count("*").alias("polls"),
        F.min("creation_time").alias("first_poll"),
        F.max("creation_time").alias("last_poll"),
    )
    order_time = F.col("order_creation_time")
    return lookup_join(
        probe.attach(count_columns), device_stats, ["device_id"], "left"
    ).select(
        "order_id",
        F.zeroifnull("polls").alias("device_polls"),
        *count_columns,
        time_offset(F.col("first_poll"), order_time, MINUTE).alias(
            "min_offset_minutes"
        ),
        time_offset(F.col("last_poll"), order_time, MINUTE).alias("max_offset_minutes"),
    )


def poll_offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, failures and orders per one-minute offset bucket within the report windows.

    Cumulative counts are read at each minute boundary and summed over all orders. The difference
    between consecutive boundaries is the number of order-poll pairs in that bucket, so the pairs
    never need to be materialized.
    """
    tables = Tables(spark, data_dir)
    start = REPORT_COVERING_WINDOW.start
    end = REPORT_COVERING_WINDOW.end
    minutes = range(int(start // MINUTE), int(end // MINUTE) + 1)
    boundaries = [
        *[Boundary(minute * MINUTE, inclusive=False) for minute in minutes],
        Boundary(end),
    ]
    boundary_time = F.col("creation_time")
    markers = Probe(order_timeline(tables.orders), log_timeline(tables.polls)).markers(
        boundaries,
        {
            "polls": SumBefore(F.lit(1)),
            "failed_polls": SumBefore(poll_failed().cast("long")),
            "next_poll": NextTime(boundary_time),
        },
    )
    # The last bucket is truncated at the window end, so it only holds polls exactly on its boundary.
    minute_has_poll = F.when(
        F.col(BOUNDARY) == len(minutes) - 1, F.col("next_poll") == boundary_time
    ).otherwise(F.col("next_poll") < boundary_time + duration(MINUTE))
    count_columns = ["polls", "failed_polls"]
    boundary_totals = markers.groupBy(BOUNDARY).agg(
        *[
            F.sum(F.col(name).cast("decimal(18,0)")).alias(name)
            for name in count_columns
        ],
        F.count_if(minute_has_poll).alias("orders"),
    )
    is_bucket_start = F.col("opens")
    minute = F.col(BOUNDARY) + F.when(is_bucket_start, minutes[0]).otherwise(
        minutes[0] - 1
    )
    sign = F.when(is_bucket_start, -1).otherwise(1)
    return (
        boundary_totals.withColumn("opens", F.explode(F.lit([True, False])))
        .groupBy(minute.alias("offset_minute"))
        .agg(
            *[
                F.sum(sign * F.col(name)).cast("long").alias(name)
                for name in count_columns
            ],
            F.sum(F.when(is_bucket_start, F.col("orders"))).alias("orders"),
        )
        .where(
            F.col("offset_minute").between(minutes[0], minutes[-1])
            & (F.col("polls") > 0)
        )
    )
