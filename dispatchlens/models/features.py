"""Features computed from the polls before and after an anchor row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.domain import (
    log_timeline,
    order_timeline,
    poll_failed,
    status_columns,
    status_timeline,
)
from dispatchlens.functions.time import HOUR, MINUTE, TimeWindow, time_offset
from dispatchlens.operators.probe import JUST_BEFORE, Probe
from dispatchlens.operators.sweep import MaxBefore, NextTime

# Time-based train/test split: models train on earlier data and are evaluated on the rest.
TRAINING_CUTOFF = "2024-03-11 00:00:00"

DEVICE_ATTRIBUTES = ("provider", "model", "app_version")

RECENT = TimeWindow("recent", -3 * MINUTE, 0)
LAST_HOUR = TimeWindow("last_hour", -HOUR, 0)
SOON = TimeWindow("soon", 0, 3 * MINUTE)


def poll_features(
    probe: Probe,
    anchor_time: Column,
    windows: Sequence[TimeWindow] = (RECENT, LAST_HOUR, SOON),
) -> dict[str, Column]:
    """Build features for each kind of poll: ``poll``, ``success``, ``failure`` and ``silence``.

    ``<kind>_<window>`` is the count in that window. ``since_<kind>`` and ``until_<kind>`` are the
    seconds from ``anchor_time`` to the previous and next occurrence. ``silence`` means a poll with
    no response. Only the ``until_`` and ``_soon`` columns use future data, and Spark prunes any
    unused columns.
    """
    conditions = {
        "poll": F.lit(True),
        "success": ~poll_failed(),
        "failure": poll_failed(),
        "silence": F.col("status_code") == 0,
    }
    features = {}
    for kind, condition in conditions.items():
        ts = F.when(condition, F.col("creation_time"))
        features[f"since_{kind}"] = time_offset(anchor_time, probe.read(MaxBefore(ts)))
        features[f"until_{kind}"] = time_offset(
            probe.read(NextTime(ts), JUST_BEFORE), anchor_time
        )
        for window, total in probe.totals(condition, windows).items():
            features[f"{kind}_{window}"] = total
    return features


def build_order_features(
    orders: DataFrame, polls: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return orders with a non-null device and time, plus their latest status and poll features."""
    probe = Probe(order_timeline(orders).placed(), log_timeline(polls))
    status_cols = status_columns(probe.state_in(status_timeline(statuses)))
    return probe.attach(
        {**status_cols, **poll_features(probe, F.col("order_creation_time"))}
    )


def log_bucket(col: Column | str, buckets_per_doubling: int = 1) -> Column:
    """Return the value's log-scale bucket index, or -1 for null."""
    return F.coalesce(
        F.floor(F.log1p(col) / F.ln(F.lit(2)) * buckets_per_doubling), F.lit(-1)
    )


def failure_rate_bucket(window: TimeWindow) -> Column:
    """Return the window's poll failure rate in tenths, rounded up, or -1 if it has no polls."""
    failure_rate = F.try_divide(f"failure_{window.name}", f"poll_{window.name}")
    return F.coalesce(F.ceil(failure_rate * 10), F.lit(-1))
