"""Relative risk of a missed order by warning sign: poll error, no polls or device status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    AFTER,
    BEFORE,
    log_timeline,
    order_timeline,
    poll_failed,
    status_columns,
    status_timeline,
)
from dispatchlens.functions.columns import stack
from dispatchlens.operators.interval import category_counts
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Probe
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

NO_POLLS = "NO_POLLS"


def warning_sign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missed-order risk ratio between orders with and without each warning sign.

    Unreliable devices show many signs and miss many orders, which inflates ``crude_ratio``.
    ``adjusted_ratio`` controls for this using the Mantel-Haenszel estimate, stratified by device.
    """
    tables = Tables(spark, data_dir)
    polls = log_timeline(tables.polls)
    probe = Probe(order_timeline(tables.orders).placed(), polls)
    indicators = {
        "is_missed": probe.totals(~poll_failed(), [AFTER])[AFTER.name] == 0,
        "is_silent": probe.totals(F.lit(1), [BEFORE])[BEFORE.name] == 0,
        "status": status_columns(probe.state_in(status_timeline(tables.statuses)))[
            "status"
        ],
    }
    orders = materialize(probe.attach(indicators), "order-findings")
    failed_polls = polls.where(poll_failed())
    error_counts = category_counts(
        order_timeline(orders), failed_polls, [BEFORE], ["error_code"]
    )
    sign_sources = {
        "error": (error_counts.where("counts[0] > 0"), F.col("error_code")),
        "silence": (orders.where("is_silent"), F.lit(NO_POLLS)),
        "status": (orders, F.col("status")),
    }
    signs = stack(
        df.select(
            "device_id", "is_missed", F.lit(kind).alias("kind"), sign.alias("sign")
        )
        for kind, (df, sign) in sign_sources.items()
    )
    count_exprs = F.count("*").alias("orders"), F.count_if("is_missed").alias("missed")
    device_totals = orders.groupBy("device_id").agg(
        F.struct(*count_exprs).alias("device")
    )
    exposed_counts = signs.groupBy("device_id", "kind", "sign").agg(*count_exprs)
    fleet_totals = orders.agg(*count_exprs).first()
    stratum_risks = _weighted_risks(F.col("device"))
    return (
        lookup_join(exposed_counts, device_totals, ["device_id"])
        .groupBy("kind", "sign")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("missed").alias("missed"),
            F.try_divide(*map(F.sum, stratum_risks)).alias("adjusted_ratio"),
        )
        .select(
            "kind",
            "sign",
            "orders",
            F.col("missed").alias("missed_orders"),
            F.try_divide(*_weighted_risks(fleet_totals)).alias("crude_ratio"),
            "adjusted_ratio",
        )
    )


def _weighted_risks(stratum: Column | Row) -> tuple[Column, Column]:
    """Return exposed and unexposed miss counts, each weighted by the other group's order share."""
    exposed_orders = F.col("orders")
    exposed_misses = F.col("missed")
    total_orders = stratum["orders"]
    exposed_share = exposed_orders / total_orders
    unexposed_share = (total_orders - exposed_orders) / total_orders
    return (
        exposed_misses * unexposed_share,
        (stratum["missed"] - exposed_misses) * exposed_share,
    )
