"""Poll failures across the whole fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import error_label, poll_failed
from dispatchlens.functions.columns import fill_nulls_with_label
from dispatchlens.functions.time import HOUR, MINUTE, duration, period_start
from dispatchlens.operators.joins import lookup_join
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

PERIOD = 10 * MINUTE
BASELINE = 6 * HOUR
MIN_SPIKE_FAILURES = 10
SPIKE_FACTOR = 3


def fleet_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each period's failure rate with its trailing baseline and flag spikes.

    A spike suggests a server-side problem. Each period's counts are exploded to the later periods
    whose baseline includes it, which avoids an unpartitioned window over the full time range.
    """
    periods_ahead = F.col("periods_ahead")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right)

    # Cross-multiply to compare the two failure rates exactly, without division.
    scaled_rate = multiply("failed_polls", "baseline_polls")
    scaled_baseline = multiply("baseline_failed", "polls")
    is_spike = (F.col("failed_polls") >= MIN_SPIKE_FAILURES) & (
        scaled_rate > SPIKE_FACTOR * scaled_baseline
    )
    return (
        Tables(spark, data_dir)
        .polls.withColumn("start", period_start("creation_time", PERIOD))
        .groupBy("start")
        .agg(F.count("*").alias("all"), F.count_if(poll_failed()).alias("failed"))
        .withColumn(
            "periods_ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE // PERIOD)))
        )
        .groupBy(
            (F.col("start") + periods_ahead * duration(PERIOD)).alias("period_start")
        )
        .agg(
            sum_if("all", periods_ahead == 0).alias("polls"),
            sum_if("failed", periods_ahead == 0).alias("failed_polls"),
            sum_if("all", periods_ahead > 0).alias("baseline_polls"),
            sum_if("failed", periods_ahead > 0).alias("baseline_failed"),
        )
        .where(F.col("polls") > 0)
        .withColumn("is_spike", is_spike)
    )


def error_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each observed status and error code pair to help choose which codes to declare."""
    polls = Tables(spark, data_dir).polls
    status_label = fill_nulls_with_label(F.col("status_code"), "NONE").alias(
        "status_label"
    )
    catalog = (
        polls.groupBy("status_code", error_label().alias("error_label"))
        .agg(
            F.count("*").alias("polls"),
            F.count_distinct("device_id").alias("devices"),
            F.min("creation_time").alias("first_seen"),
            F.max("creation_time").alias("last_seen"),
        )
        .select(
            status_label, "error_label", "polls", "devices", "first_seen", "last_seen"
        )
    )
    catalog = materialize(catalog, "code-catalog")
    status_totals = catalog.groupBy("status_label").agg(
        F.sum("polls").alias("status_polls")
    )
    share = (F.col("polls") / F.col("status_polls")).alias("share_of_status")
    return lookup_join(catalog, status_totals, ["status_label"]).select(
        *catalog.columns, share
    )
