"""Estimates stay within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from dispatchlens.functions.time import timestamp_literal
from dispatchlens.plans.estimates.distributions import (
    approx_frequent_errors,
    approx_poll_gap_quantiles,
)
from dispatchlens.plans.estimates.summaries import (
    approx_active_devices,
    approx_poll_counts,
    estimate_active_devices,
    sketch_hourly_devices,
)
from tests.compare import run_sql

VALID_POLLS_SUBQUERY = (
    "(FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL)"
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_keyed_by_first_column(sql: str, data_dir: str) -> dict:
    return {row[0]: row[1:] for row in run_sql(sql, data_dir)[1]}


def test_poll_counts_lie_between_narrowed_and_widened_windows(spark, data_dir):
    sql = """
        SELECT order_id, list((epoch_us(creation_time) - epoch_us(order_creation_time)) / 1e6)
        FROM device_orders LEFT JOIN polling_events USING (device_id) GROUP BY order_id
    """
    exact = query_keyed_by_first_column(sql, data_dir)
    estimates = approx_poll_counts(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for order_id, *counts in estimates:
        offsets = [seconds for seconds in exact[order_id][0] if seconds is not None]
        for count, (start, end) in zip(
            counts, [(-180, 0), (0, 180), (-3600, 0)], strict=True
        ):
            low, high = (
                sum(start - m <= s <= end + m for s in offsets) for m in (-60, 60)
            )
            assert low <= count <= high


def test_active_devices_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH seen AS (
          SELECT date_trunc('hour', creation_time) AS hour, device_id, count(*) AS polls,
                 count(error_code) > 0 AS failed
          FROM {VALID_POLLS_SUBQUERY} GROUP BY 1, 2
        )
        SELECT h.hour, sum(polls) FILTER (s.hour = h.hour), count(*) FILTER (s.hour = h.hour),
               count(*) FILTER (s.hour = h.hour AND failed), count(DISTINCT device_id)
        FROM (SELECT DISTINCT hour FROM seen) h
        JOIN seen s ON s.hour BETWEEN h.hour - INTERVAL 23 HOUR AND h.hour GROUP BY 1
    """
    exact = query_keyed_by_first_column(sql, data_dir)
    estimates = approx_active_devices(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for hour, poll_count, *device_counts in estimates:
        assert poll_count == exact[hour][0]
        assert device_counts == pytest.approx(exact[hour][1:], rel=0.05, abs=2)


def test_saturated_sketches_are_invariant_to_duplicates_and_partitioning(spark):
    def estimate_device_counts(num_copies: int, num_partitions: int) -> tuple:
        polls = spark.range(50_000 * num_copies, numPartitions=num_partitions).select(
            (F.col("id") % 50_000).alias("device_id"),
            timestamp_literal("2024-01-01").alias("creation_time"),
            F.lit("TIMEOUT").alias("error_code"),
        )
        return estimate_active_devices(sketch_hourly_devices(polls)).first()[2:]

    assert (
        estimate_device_counts(1, 1)
        == estimate_device_counts(3, 7)
        == pytest.approx((50_000,) * 3, rel=0.03)
    )


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        WITH gaps AS (
          SELECT device_id, (t - lag(t) OVER (PARTITION BY device_id ORDER BY t)) / 1e6 AS gap
          FROM (SELECT DISTINCT device_id, epoch_us(creation_time) AS t FROM {VALID_POLLS_SUBQUERY})
        )
        SELECT coalesce(app_version, 'UNKNOWN'), list(gap ORDER BY gap)
        FROM gaps LEFT JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
        WHERE gap IS NOT NULL GROUP BY 1
    """
    exact = query_keyed_by_first_column(sql, data_dir)
    estimates = approx_poll_gap_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for version, count, *quantiles in estimates:
        (gaps,) = exact[version]
        assert count == len(gaps)
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]


def test_frequent_errors_include_all_heavy_hitters_and_exclude_rare_errors(
    spark, large_dir
):
    sql = """
        SELECT device_id, error_code, count(*) FROM polling_events
        WHERE device_id IS NOT NULL AND error_code IS NOT NULL GROUP BY 1, 2
    """
    exact = {row[:2]: row[2] for row in run_sql(sql, large_dir)[1]}
    estimates = {
        row[:2]: row[2] for row in approx_frequent_errors(spark, large_dir).collect()
    }
    error_bound = sum(exact.values()) / 2_000
    assert {pair for pair, count in exact.items() if count > 2 * error_bound} <= set(
        estimates
    )
    assert all(
        exact[pair] >= error_bound >= abs(exact[pair] - n)
        for pair, n in estimates.items()
    )
