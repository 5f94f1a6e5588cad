"""As-of joins that match each anchor to its nearest events, over an unbounded time range."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import Side, TimeWindow
from dispatchlens.operators.joins import balanced_join
from dispatchlens.operators.probe import (
    ANCHOR,
    JUST_AFTER,
    JUST_BEFORE,
    Probe,
    boundary_index,
    is_event,
)
from dispatchlens.operators.sweep import Next, Previous, SumBefore
from dispatchlens.operators.timeline import Timeline
from dispatchlens.storage.scratch import materialize

Direction = Literal["backward", "forward", "nearest"]


def asof_join(
    anchors: Timeline,
    events: Timeline,
    *,
    direction: Direction = "backward",
    ties: Literal["first", "all"] = "first",
    tolerance: float | None = None,
    null_safe: bool = False,
    into: str = "event",
) -> DataFrame:
    """Left-join each anchor to the nearest event with the same key, as the struct column ``into``.

    ``backward`` searches at or before the anchor and ``forward`` at or after it; ``nearest`` does
    both and prefers the earlier event on a tie. Events over ``tolerance`` seconds away never match.
    For equal timestamps, ``first`` picks the lowest ``seq`` and ``all`` returns a row per event.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction: {direction!r}")
    if ties not in ("first", "all"):
        raise ValueError(f"unknown tie rule: {ties!r}")
    events = events.placed(null_safe)
    if ties == "first":
        return _first_match(anchors, events, direction, tolerance, null_safe, into)
    if direction != "nearest" and tolerance is None and not null_safe:
        # One sweep finds the nearest timestamp and retains its rows, so events are scanned once.
        side = "before" if direction == "backward" else "after"
        tied_matches = join_nearest_events(
            anchors, events, 1, sides=[side], dense=True, how="left"
        )
        return tied_matches.drop("side", "rank").withColumnRenamed("event", into)
    matched = _first_match(
        anchors, events.times(), direction, tolerance, null_safe, "_time"
    )
    lookups = materialize(
        matched.withColumn("_time", F.col("_time")[events.time]), "asof-times"
    )
    candidates = events.rows.select(
        F.col(events.key).alias("_event_key"),
        F.col(events.time).alias("_event_time"),
        events.payload().alias(into),
    )
    join_keys = ["_event_key", "_event_time"]
    return balanced_join(
        lookups,
        candidates,
        [anchors.key, "_time"],
        join_keys,
        "left",
        null_safe=null_safe,
    ).drop("_time", *join_keys)


def _first_match(
    anchors: Timeline,
    events: Timeline,
    direction: Direction,
    tolerance: float | None,
    null_safe: bool,
    into: str,
) -> DataFrame:
    payload = events.payload()
    anchor_time = F.col(anchors.time)
    events, tie_order = _break_ties_by_lowest_seq(events, direction)
    probe = Probe(anchors, events, tie_order=tie_order, null_safe=null_safe)
    if direction == "backward":
        match = probe.read(Previous(payload), JUST_AFTER)
    elif direction == "forward":
        match = probe.read(Next(payload), JUST_BEFORE)
    else:
        earlier = probe.read(Previous(payload))
        later = probe.read(Next(payload))
        later_is_nearer = (
            later[events.time] - anchor_time < anchor_time - earlier[events.time]
        )
        match = F.when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    if tolerance is not None:
        tolerance_window = TimeWindow("tolerance", -tolerance, tolerance)
        match = F.when(tolerance_window.holds(match[events.time], anchor_time), match)
    return probe.attach({into: match})


def _break_ties_by_lowest_seq(
    events: Timeline, direction: Direction
) -> tuple[Timeline, Column | None]:
    """Return events and a tiebreaker that resolve equal timestamps to the lowest ``seq``."""
    if events.seq is None:
        return events, None
    if direction == "forward":
        return events, F.col(events.seq)
    if direction == "backward" and events.has_integer_seq():
        return events, F.bitwise_not(events.seq)
    return events.without_ties(), None


def join_nearest_events(
    anchors: Timeline,
    events: Timeline,
    k: int,
    *,
    sides: Sequence[Side] = ("before", "after"),
    dense: bool = False,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join each anchor to its nearest events, with ``rank`` 1 to ``k`` on each ``side``.

    If ``dense``, events with equal timestamps share a rank; otherwise their integer ``seq`` breaks
    ties. An event at the anchor's timestamp matches both sides. Matches are returned in the struct
    column ``event``; ``how="left"`` keeps unmatched ranks.

    Events are numbered once per key. Each anchor derives its neighbors' numbers from its own
    position in that sequence and equi-joins on them, so only the output pairs are generated.
    """
    if not dense and not events.has_integer_seq():
        raise ValueError("numbering simultaneous events needs an integer seq column")
    if not dense and len(sides) > 1:
        return stack(
            join_nearest_events(anchors, events, k, sides=[s], how=how) for s in sides
        )
    anchors = anchors if how == "left" else anchors.placed()
    numbered = _number_events(anchors, events, k, sides, dense)
    index = F.when(F.col(ANCHOR)[anchors.time].isNotNull(), F.col("_number"))
    rank = F.col("rank")
    lookups = (
        numbered.where(F.col("side").isNotNull())
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .select(
            f"{ANCHOR}.*",
            "side",
            "rank",
            F.when(F.col("side") == "before", index + 1 - rank)
            .otherwise(index + rank)
            .alias("_wanted"),
        )
    )
    candidates = numbered.where(F.col("side").isNull()).select(
        "_key", "_number", "event"
    )
    pairs = balanced_join(
        lookups, candidates, [anchors.key, "_wanted"], ["_key", "_number"], how
    )
    return pairs.drop("_wanted", "_key", "_number")


def _number_events(
    anchors: Timeline, events: Timeline, k: int, sides: Sequence[Side], dense: bool
) -> DataFrame:
    """Number the anchor markers (non-null ``side``) and the events within ``k`` ranks of one."""
    boundaries = [{"before": JUST_AFTER, "after": JUST_BEFORE}[side] for side in sides]
    event_time = F.col(events.time)
    if dense:
        sweep = Probe(anchors, events).interleave(boundaries)
        sweep = sweep.fold(_previous=Previous(F.when(is_event(), event_time)))
        increment = (is_event() & ~F.col("_previous").eqNullSafe(event_time)).cast(
            "long"
        )
    else:
        tie_order = (
            F.bitwise_not(events.seq) if "before" in sides else F.col(events.seq)
        )
        sweep = Probe(anchors, events, tie_order=tie_order).interleave(boundaries)
        increment = is_event().cast("long")
    index = F.col("_passed") + increment
    marker_index = F.when(~is_event(), index)
    is_near_marker = (index - F.col("_behind") <= k) | (F.col("_ahead") - index < k)
    filtered = (
        sweep.fold(_passed=SumBefore(increment))
        .fold(_behind=Previous(marker_index), _ahead=Next(marker_index))
        .where(~is_event() | is_near_marker)
    )
    numbered = filtered.rows.select(
        F.col(events.key).alias("_key"),
        index.alias("_number"),
        F.get(F.lit(list(sides)), boundary_index()).alias("side"),
        ANCHOR,
        F.when(is_event(), events.payload()).alias("event"),
    )
    return materialize(numbered, "numbered-events")
