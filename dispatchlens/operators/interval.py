"""Interval joins and event aggregations over time windows relative to anchors."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import (
    SECOND,
    TimeWindow,
    duration,
    period_start,
    since_epoch,
)
from dispatchlens.operators.joins import balanced_join, skew_aware_inner_join
from dispatchlens.operators.probe import ANCHOR, BOUNDARY, Boundary, Probe
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.operators.sweep import SumBefore
from dispatchlens.operators.timeline import Timeline

_EVENT_JOIN_KEYS = ["_event_key", "_event_bucket"]


def interval_join(
    anchors: Timeline, events: Timeline, window: TimeWindow, *, null_safe: bool = False
) -> DataFrame:
    """Join each anchor to the events with the same key that fall within ``window``.

    The join is on key and time bucket. Buckets are as long as the window, so an anchor's window
    overlaps at most two. Each event is in exactly one, so no pair is duplicated. The result has the
    anchor columns, the non-key event columns (whose names must not collide with them), and the
    interval ``offset``.
    """
    anchor_rows = _explode_anchor_buckets(anchors.placed(null_safe), window)
    event_rows = _bucket_events(events.placed(null_safe), window)
    pairs = balanced_join(
        anchor_rows.withColumn("_anchor_at", since_epoch(F.col(anchors.time))),
        event_rows.withColumn("_event_at", since_epoch(F.col(events.time))),
        [anchors.key, "_bucket"],
        _EVENT_JOIN_KEYS,
        null_safe=null_safe,
    )
    return (
        pairs.withColumn("offset", F.col("_event_at") - F.col("_anchor_at"))
        .where(F.col("offset").between(duration(window.start), duration(window.end)))
        .drop("_bucket", "_anchor_at", "_event_at", *_EVENT_JOIN_KEYS)
    )


def _bucket_seconds(window: TimeWindow) -> int:
    return max(1, math.ceil(window.end - window.start))


def _bucket_events(events: Timeline, window: TimeWindow) -> DataFrame:
    bucket = period_start(events.time, _bucket_seconds(window))
    bucketed = events.rows.withColumn("_event_bucket", bucket)
    return bucketed.withColumnRenamed(events.key, "_event_key")


def _explode_anchor_buckets(anchors: Timeline, window: TimeWindow) -> DataFrame:
    time = F.col(anchors.time)
    width = _bucket_seconds(window)
    first_bucket = F.col("_bucket")
    return (
        anchors.rows.withColumn(
            "_bucket", period_start(time + duration(window.start), width)
        )
        .withColumn(
            "_bucket", F.explode(F.array(first_bucket, first_bucket + duration(width)))
        )
        .where(F.col("_bucket") <= time + duration(window.end))
    )


def window_totals(
    anchors: Timeline,
    events: Timeline,
    windows: DataFrame,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure per distinct anchor and ``window_name``, returning 0 for empty windows.

    ``windows`` holds each window's name and its inclusive start and end offsets in seconds. It is
    joined as a DataFrame, so the query plan is the same for any number of windows.
    """
    time = F.col(anchors.time)
    start = F.col("_start")
    end = F.col("_end")
    repartitioned = anchors.rows.repartition(shuffle_partitions(windows.sparkSession))
    anchor_windows = repartitioned.crossJoin(
        windows.toDF("window_name", "_start", "_end")
    ).withColumns(
        {
            "_start": time + start * duration(SECOND),
            "_end": time + end * duration(SECOND),
        }
    )
    probe = Probe(replace(anchors, rows=anchor_windows), events)
    boundaries = [Boundary(inclusive=False, column="_start"), Boundary(column="_end")]
    markers = probe.markers(
        boundaries, {n: SumBefore(v.cast("long")) for n, v in measures.items()}
    )
    is_valid_window = F.col(f"{ANCHOR}._start") <= F.col(f"{ANCHOR}._end")
    return (
        markers.groupBy(events.key, ANCHOR)
        .agg(
            *[
                (F.max_by(name, BOUNDARY) - F.min_by(name, BOUNDARY)).alias(name)
                for name in measures
            ]
        )
        .select(
            f"{ANCHOR}.*",
            *[
                F.when(is_valid_window, F.col(n)).otherwise(0).alias(n)
                for n in measures
            ],
        )
        .drop("_start", "_end")
    )


def category_counts(
    anchors: Timeline,
    events: Timeline,
    windows: Sequence[TimeWindow],
    categories: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Count ``events`` per distinct anchor and combination of ``categories`` that occurs near it.

    The ``counts`` array has one entry per window, and null is treated as a regular category value.
    Per-bucket summaries first narrow down each anchor's candidate combinations, so the cost scales
    with the output size even if there are millions of categories.
    """
    covering_window = TimeWindow.covering(windows)
    anchors = anchors.placed(null_safe)
    events = events.placed(null_safe)
    bucket_summaries = (
        _bucket_events(events, covering_window)
        .groupBy(*_EVENT_JOIN_KEYS, *categories)
        .agg(F.min(events.time).alias("_first"), F.max(events.time).alias("_last"))
    )
    time = F.col(anchors.time)
    anchor_buckets = _explode_anchor_buckets(anchors, covering_window)
    candidates = (
        skew_aware_inner_join(
            anchor_buckets,
            bucket_summaries,
            [anchors.key, "_bucket"],
            _EVENT_JOIN_KEYS,
            null_safe=null_safe,
        )
        .where(F.col("_last") >= time + duration(covering_window.start))
        .where(F.col("_first") <= time + duration(covering_window.end))
        .drop("_bucket", *_EVENT_JOIN_KEYS, "_first", "_last")
        .distinct()
    )
    probe = Probe(
        anchors.derive(candidates), events, by=categories, null_safe=null_safe
    )
    return probe.attach({"counts": F.array(*probe.totals(F.lit(1), windows).values())})
