"""Rate limiting replayed over a log: a row fires unless its key fired within the cooldown period.

Each firing depends on the previous one, so a single task must scan each key in time order. Hot keys
with too many timestamps for one task are first contracted by pointer jumping. Each timestamp gets a
step pointing to the timestamp that would fire next if it fired. Consecutive steps are then merged
pairwise within time blocks that double on every iteration, and unreachable timestamps are dropped.
A dense key halves each time, so the number of iterations is logarithmic in its row count rather
than dependent on the time range.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import duration, interval_to_seconds, timestamp_literal
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import JUST_BEFORE, Boundary, Probe
from dispatchlens.operators.skew import hot_key_threshold
from dispatchlens.operators.sweep import MaxBefore, Next, NextTime, SumAfter
from dispatchlens.operators.timeline import Timeline
from dispatchlens.storage.scratch import materialize


def throttle(
    log: Timeline, cooldown_seconds: int, rows_per_task: int | None = None
) -> DataFrame:
    """Return the key, time and seq of the rows that fire, with their ``number`` within the key.

    ``suppressed`` counts the rows between a firing and the next. No task scans more than
    ``rows_per_task`` timestamps of a key; this defaults to the hot key threshold.
    """
    log = log.placed()
    limit = rows_per_task or hot_key_threshold(log.rows.sparkSession)
    timestamps = log.times().rows.toDF("key", "at")
    hot_keys = _find_hot_keys(timestamps, limit)
    steps = timestamps.withColumn("due", F.col("at") + duration(cooldown_seconds))
    if hot_keys.isEmpty():
        firings = _scan_firings(steps)
    else:
        hot_timestamps = lookup_join(
            timestamps, hot_keys, ["key"], "left_semi"
        ).distinct()
        contracted = _contract_steps(
            materialize(hot_timestamps, "instants"), cooldown_seconds, limit
        )
        hot_firings = (
            _scan_firings(contracted)
            .join(contracted, ["key", "at"])
            .select("key", F.explode("path"))
        )
        firings = _scan_firings(
            lookup_join(steps, hot_keys, ["key"], "left_anti")
        ).union(hot_firings)
    return _with_firing_stats(
        log.derive(firings.toDF(log.key, log.time), seq=None), log
    )


def _find_hot_keys(rows: DataFrame, limit: int) -> DataFrame:
    return materialize(
        rows.groupBy("key").count().where(F.col("count") > limit), "large-keys"
    )


def _scan_firings(steps: DataFrame) -> DataFrame:
    """Return each key's first timestamp, then the first at or after each firing's ``due`` time."""
    sorted_steps = F.col("steps")

    def append_if_due(acc: Column, step: Column) -> Column:
        is_due = step["at"] >= F.element_at(acc, -1)["due"]
        return F.when(is_due, F.concat(acc, F.array(step))).otherwise(acc)

    return (
        steps.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("at", "due"))).alias("steps"))
        .select(
            "key",
            F.inline(
                F.aggregate(sorted_steps, F.slice(sorted_steps, 1, 1), append_if_due)
            ),
        )
        .drop("due")
    )


def _contract_steps(
    timestamps: DataFrame, cooldown_seconds: int, limit: int
) -> DataFrame:
    """Contract each key's timestamps into at most ``limit`` steps.

    Each step holds the ``path`` of firings from ``at`` up to ``due``. After every iteration a step
    points outside its block, and ``due`` is null if nothing fires after it.
    """
    timeline = Timeline(timestamps, "key", "at")
    probe = Probe(timeline, timeline)
    time = F.col("at")
    steps = probe.attach(
        {
            "due": probe.read(
                NextTime(time), Boundary(cooldown_seconds, inclusive=False)
            ),
            "is_first": probe.read(MaxBefore(time), JUST_BEFORE).isNull(),
            "path": F.array(time),
        }
    )
    steps, finished = materialize(steps, "steps"), []
    for iteration in count(1):
        steps = materialize(
            _filter_reachable_steps(_doubled(steps, cooldown_seconds << iteration)),
            "steps",
        )
        hot_keys = _find_hot_keys(steps, limit)
        if hot_keys.isEmpty():
            return stack([*finished, steps])
        finished.append(lookup_join(steps, hot_keys, ["key"], "left_anti"))
        steps = lookup_join(steps, hot_keys, ["key"], "left_semi")


def _doubled(steps: DataFrame, block_seconds: int) -> DataFrame:
    """Merge each step that ends within its own block with its successor."""

    def block_start(col_name: str) -> Column:
        seconds = interval_to_seconds(F.col(col_name) - timestamp_literal("0001-01-01"))
        return seconds - seconds % block_seconds

    successors = steps.select("key", "at", "due", "path").toDF(
        "key", "due", "next_due", "next_path"
    )
    same_block = block_start("at") == block_start("due")
    is_extended = F.col("next_path").isNotNull()
    return lookup_join(
        steps, successors, ["key", "due"], "left", where=same_block
    ).select(
        "key",
        "at",
        F.when(is_extended, F.col("next_due")).otherwise(F.col("due")).alias("due"),
        "is_first",
        F.coalesce(F.concat("path", "next_path"), "path").alias("path"),
    )


def _filter_reachable_steps(steps: DataFrame) -> DataFrame:
    first_steps = steps.where("is_first").select("key", "at")
    return steps.join(
        first_steps.union(steps.select("key", "due")).distinct(), ["key", "at"]
    )


def _with_firing_stats(firings: Timeline, log: Timeline) -> DataFrame:
    probe = Probe(firings, log, tie_order=F.col(log.seq))
    aggregates = {log.seq: Next(F.col(log.seq)), "_from_here": SumAfter(F.lit(1))}
    with_counts = probe.attach(
        {name: probe.read(agg, JUST_BEFORE) for name, agg in aggregates.items()}
    )
    # A key fires at most once per cooldown period, so every window partition is small.
    window_spec = Window.partitionBy(log.key).orderBy(log.time)
    rows_from_next = F.lead("_from_here", default=0).over(window_spec)
    return with_counts.withColumns(
        {
            "number": F.row_number().over(window_spec).cast("long"),
            "suppressed": F.col("_from_here") - rows_from_next - 1,
        }
    ).drop("_from_here")
