"""Profile the input tables for nulls, duplicates, conflicting records and coverage gaps."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.skew import (
    WeightedKeys,
    find_hot_keys,
    hot_key_threshold,
    shuffle_partitions,
)
from dispatchlens.sources.tables import Tables


def _aggregate_by_device_time(
    df: DataFrame, time_column: str, payload_columns: list[str]
) -> DataFrame:
    """Count rows and flag conflicting payloads per (device, timestamp) key, including null keys.

    Most keys have one row, so map-side aggregation would only waste memory. These rows are
    repartitioned first, with a partition count that scales with table size. Hot keys, e.g. from a
    frozen clock, do use map-side aggregation so that no single task receives all their rows.
    """
    spark = df.sparkSession
    # Put the timestamp first: it resolves almost every comparison, which makes sorting cheap.
    key_columns = [time_column, "device_id"]
    payload = F.struct(*payload_columns)
    num_partitions = max(
        shuffle_partitions(spark), ceil(df.count() / hot_key_threshold(spark))
    )
    keyed = df.withColumn("_instant", F.xxhash64(*key_columns))
    hot_keys = find_hot_keys(WeightedKeys(keyed.select("_instant")))

    def aggregate_by_key(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key_columns).agg(
            F.count("*").alias("rows"),
            (F.min(payload) != F.max(payload)).alias("differ"),
        )

    is_hot = hot_keys.holds("_instant")
    non_hot_stats = aggregate_by_key(
        keyed.where(~is_hot).repartition(num_partitions, *key_columns)
    )
    return (
        non_hot_stats.union(aggregate_by_key(keyed.where(is_hot)))
        if hot_keys
        else non_hot_stats
    )


def profile_table(
    df: DataFrame, table_name: str, time_column: str, payload_columns: list[str]
) -> DataFrame:
    """Return a single-row profile of a table's null counts, duplicate keys and time range.

    ``tied_instants`` counts the (device, timestamp) keys with multiple rows, and
    ``conflicting_instants`` counts those whose rows differ in ``payload_columns``.
    """
    key_stats = _aggregate_by_device_time(df, time_column, payload_columns)
    is_null_device = F.col("device_id").isNull()
    is_null_time = F.col(time_column).isNull()
    has_valid_key = ~is_null_device & ~is_null_time
    count_conditions = {
        "row_count": F.lit(True),
        "null_devices": is_null_device,
        "null_times": is_null_time,
    }
    return key_stats.agg(
        F.lit(table_name).alias("table_name"),
        *[
            F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).alias(metric)
            for metric, condition in count_conditions.items()
        ],
        F.count_if(has_valid_key & (F.col("rows") > 1)).alias("tied_instants"),
        F.count_if(has_valid_key & F.col("differ")).alias("conflicting_instants"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    )


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the orders table, poll log and status log."""
    tables = Tables(spark, data_dir)
    table_specs = [
        (tables.orders, "device_orders", "order_creation_time", ["order_id"]),
        (
            tables.polls,
            "polling_events",
            "creation_time",
            ["status_code", "error_code"],
        ),
        (tables.statuses, "connectivity_status", "creation_time", ["status"]),
    ]
    return reduce(DataFrame.union, [profile_table(*spec) for spec in table_specs])


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's rows per table; ``unobserved`` devices have orders but no log rows."""
    tables = Tables(spark, data_dir)
    sources = {
        "listings": tables.devices,
        "orders": tables.orders,
        "polls": tables.polls,
        "status_rows": tables.statuses,
    }
    tagged_sources = [
        df.select("device_id", F.lit(index).alias("source"))
        for index, df in enumerate(sources.values())
    ]
    is_unobserved = (F.col("orders") > 0) & (F.col("polls") + F.col("status_rows") == 0)
    return (
        reduce(DataFrame.union, tagged_sources)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            *[
                F.count_if(F.col("source") == i).alias(name)
                for i, name in enumerate(sources)
            ]
        )
        .select(
            "device_id",
            (F.col("listings") > 0).alias("registered"),
            "orders",
            "polls",
            "status_rows",
            is_unobserved.alias("unobserved"),
        )
    )
