"""Classify the causes of missed orders so that support knows whom to contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    AFTER,
    OFFLINE,
    log_timeline,
    order_timeline,
    poll_failed,
    status_columns,
    status_timeline,
    failure_conditions,
)
from dispatchlens.operators.probe import Probe
from dispatchlens.sources.tables import Tables


def explain_missed_orders(
    orders: DataFrame, polls: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each order with no successful poll in the next three minutes, with a ``cause``.

    If the device polled in that window, the cause is its most frequent failure type, with ties
    broken in this order: ``no_response``, ``client_error``, ``server_error``, ``other_error``.
    Otherwise it is ``logged_offline``, ``never_polled`` (no earlier polls) or ``not_running``.
    """
    probe = Probe(order_timeline(orders).placed(), log_timeline(polls))
    failure_types = failure_conditions()
    count_conditions = {
        "successes": ~poll_failed(),
        "failed_polls": poll_failed(),
        **failure_types,
    }
    counts = {
        name: probe.totals(condition, [AFTER])[AFTER.name]
        for name, condition in count_conditions.items()
    }
    last_poll_time, _ = probe.nearest_times()
    status = status_columns(probe.state_in(status_timeline(statuses)))

    failure_counts = {name: F.col(name) for name in failure_types}
    failure_counts["other_error"] = F.col("failed_polls") - sum(failure_counts.values())
    count_array = F.array(*failure_counts.values())
    top_failure = F.get(
        F.lit(list(failure_counts)),
        F.array_position(count_array, F.array_max(count_array)) - 1,
    )
    cause = (
        F.when(F.col("failed_polls") > 0, top_failure)
        .when(F.col("status") == OFFLINE, "logged_offline")
        .when(F.isnull("last_poll_time"), "never_polled")
        .otherwise("not_running")
    )
    return (
        probe.attach({**counts, **status, "last_poll_time": last_poll_time})
        .where(F.col("successes") == 0)
        .select(
            "order_id",
            "device_id",
            cause.alias("cause"),
            "failed_polls",
            "last_poll_time",
        )
    )


def missed_order_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missed order with the most likely reason its device did not receive it."""
    tables = Tables(spark, data_dir)
    return explain_missed_orders(tables.orders, tables.polls, tables.statuses)
