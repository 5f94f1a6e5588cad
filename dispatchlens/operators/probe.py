"""Aggregate the events around each anchor without a range join.

Each anchor inserts a marker row among its key's events at every boundary it queries, and a single
sweep computes running aggregates at the markers. The nearest event is the last value seen at a
marker, and a window's total is the difference between the running sums at its two boundaries. The
cost scales with anchors plus events, regardless of window size or key skew::

    probe = Probe(orders, polls)
    counts = probe.totals(F.lit(1), [TimeWindow("last_hour", -3600, 0)])
    before, after = probe.nearest_times()
    enriched_orders = probe.attach({**counts, "before": before, "after": after})
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import quote_identifier, stack
from dispatchlens.functions.time import TimeWindow, duration_sql
from dispatchlens.operators.skew import precompute_hot_keys, shuffle_partitions
from dispatchlens.operators.sweep import (
    WindowAggregate,
    MaxBefore,
    NextTime,
    Previous,
    SumBefore,
    Sweep,
)
from dispatchlens.operators.timeline import Timeline

ANCHOR = "_anchor"
BOUNDARY = "_edge"

# Above this many boundaries, anchors are repartitioned before being exploded into markers.
MANY_BOUNDARIES_THRESHOLD = 10

# 0 for events and null for state log rows. For markers it is the 1-based boundary index, negated if
# the marker sorts before events with the same timestamp.
_MARKER = "_mark"
_TIEBREAKER = "_tie"
_SALT = "_splitter"


@dataclass(frozen=True)
class Boundary:
    """A point in event time, offset by ``seconds`` from the anchor's time or from its ``column``.

    Events at exactly that time sort before the boundary if it is ``inclusive``, otherwise after it.
    """

    seconds: float = 0
    inclusive: bool = True
    column: str | None = None


JUST_AFTER = Boundary()
JUST_BEFORE = Boundary(inclusive=False)


def window_boundaries(window: TimeWindow) -> tuple[Boundary, Boundary]:
    """Return a window's start and end boundaries, which are equal if it ends before it starts."""
    start = Boundary(window.start, inclusive=False)
    return start, (Boundary(window.end) if window.start <= window.end else start)


def is_event() -> Column:
    """Return whether an interleaved row is an event rather than a marker."""
    return F.expr(f"{_MARKER} = 0")


def boundary_index() -> Column:
    """Return a marker's 0-based index into the list of boundaries."""
    return F.expr(f"abs({_MARKER}) - 1")


class Probe:
    """Registers aggregates over ``events``, then evaluates them for all ``anchors`` in one sweep.

    Anchors match events on the key and, null-safely, on the ``by`` columns. Null timestamps never
    match, and null keys match only if ``null_safe``. Events with the same timestamp are sorted by
    ascending ``tie_order``, if given.
    """

    def __init__(
        self,
        anchors: Timeline,
        events: Timeline,
        *,
        by: Sequence[str] = (),
        tie_order: Column | None = None,
        null_safe: bool = False,
    ) -> None:
        self._anchors = anchors
        self._events = events.placed(null_safe)
        self._by = by
        self._tie_order = tie_order
        self._null_safe = null_safe
        self._state_logs: dict[str, Timeline] = {}
        self._groundwork: dict[str, WindowAggregate] = {}
        self._fold_names: dict[WindowAggregate, str] = {}
        self._reading_names: dict[tuple[str, Boundary], str] = {}

    def read(self, agg: WindowAggregate, boundary: Boundary = JUST_AFTER) -> Column:
        """Return the value of an event aggregate at ``boundary``, as a column for ``attach``."""
        return F.expr(self._reading(self._name_of(agg), boundary))

    def total_between(
        self, running_sum: SumBefore, start: Boundary, end: Boundary
    ) -> Column:
        """Return the change in a running sum between two boundaries."""
        name = self._name_of(running_sum)
        return F.expr(f"{self._reading(name, end)} - {self._reading(name, start)}")

    def totals(self, value: Column, windows: Sequence[TimeWindow]) -> dict[str, Column]:
        """Sum an integer column, or count a condition, in each window, keyed by window name."""
        running_sum = SumBefore(value.cast("long"))
        return {
            w.name: self.total_between(running_sum, *window_boundaries(w))
            for w in windows
        }

    def nearest_times(self) -> tuple[Column, Column]:
        """Return the latest event time at or before the anchor, and the earliest at or after it."""
        time = F.col(self._events.time)
        prev_time = self.read(MaxBefore(time))
        next_time = self.read(NextTime(time))
        return prev_time, F.when(
            prev_time == F.col(self._anchors.time), prev_time
        ).otherwise(next_time)

    def nearest_ties(self) -> tuple[Column, Column]:
        """Return the number of events at each of the ``nearest_times``, or null if there is none."""
        time = F.col(self._events.time)
        preceding_count = F.col("_passed")
        running_count = SumBefore(F.lit(1))
        self._groundwork = {
            "_passed": running_count,
            "_earlier": MaxBefore(time),
            "_later": NextTime(time),
        }
        prev_group_start = self.read(
            MaxBefore(F.when(~F.equal_null("_earlier", time), preceding_count))
        )
        next_group_end = self.read(
            NextTime(F.when(~F.equal_null("_later", time), preceding_count + 1))
        )
        prev_ties = self.read(running_count) - prev_group_start
        next_ties = next_group_end - self.read(running_count)
        is_exact_match = self.nearest_times()[0] == F.col(self._anchors.time)
        return prev_ties, F.when(is_exact_match, prev_ties).otherwise(next_ties)

    def state_in(self, log: Timeline) -> Column:
        """Return the latest row of ``log`` at or before the anchor, as a struct.

        Ties are broken by lowest seq. This as-of join reuses the events' shuffle to avoid another.
        """
        if self._by:
            raise ValueError(
                "a state log has no categories, so it cannot join a probe by them"
            )
        name = f"_state_{len(self._state_logs)}"
        log = log.placed(self._null_safe)
        self._state_logs[name] = log if log.has_integer_seq() else log.without_ties()
        return F.expr(self._reading(name, JUST_AFTER))

    def attach(self, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns`` to every anchor row, computed from its fields and aggregate values."""
        boundaries = list(
            dict.fromkeys(boundary for _, boundary in self._reading_names)
        )
        markers = self.markers(
            boundaries, {name: agg for agg, name in self._fold_names.items()}
        )
        if len(boundaries) == 1:
            results = markers.withColumnsRenamed(
                {agg: name for (agg, _), name in self._reading_names.items()}
            )
        else:
            results = self._one_row_per_anchor(markers, boundaries)
        value_cols = list(self._reading_names.values())
        return (
            results.selectExpr(f"{ANCHOR}.*", *value_cols)
            .withColumns(dict(columns))
            .drop(*value_cols)
        )

    def markers(
        self, boundaries: Sequence[Boundary], aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Return one row per anchor and boundary, with every aggregate evaluated at that boundary.

        The key, ``by`` and time columns use the events' column names. ``ANCHOR`` holds the anchor
        row and ``BOUNDARY`` the index into ``boundaries``.
        """
        is_event_row = is_event()
        time_col = self._events.time
        state_aggregates = {
            name: Previous(F.col(name), sparse=True) for name in self._state_logs
        }
        aggregates, sweep = _restrict_to_events(
            aggregates
        ) | state_aggregates, self.interleave(boundaries)
        if self._groundwork:
            sweep = sweep.fold(**_restrict_to_events(self._groundwork))
        aggregated = sweep.fold(
            **{f"_at_{name}": agg for name, agg in aggregates.items()}
        )
        values = [
            F.expr(
                f"if({quote_identifier(time_col)} IS NULL, {agg.empty}, _at_{name}) AS {name}"
            )
            for name, agg in aggregates.items()
        ]
        return aggregated.rows.where(~is_event_row).select(
            self._events.key,
            *self._by,
            time_col,
            ANCHOR,
            boundary_index().alias(BOUNDARY),
            *values,
        )

    def interleave(self, boundaries: Sequence[Boundary]) -> Sweep:
        """Union the events and anchor markers into one sweep; ``is_event`` distinguishes them."""
        inputs = [self._anchors, self._events, *self._state_logs.values()]
        keys = [
            self._anchors.keys(len(boundaries)),
            *[log.keys() for log in inputs[1:]],
        ]
        hot_keys = precompute_hot_keys(
            keys, is_derived=any(timeline.source for timeline in inputs)
        )
        anchors, events, *logs = [
            timeline.computed_once() if hot_keys else timeline for timeline in inputs
        ]
        state_dfs = map(self._state_rows, self._state_logs, logs)
        df = stack(
            [
                self._event_rows(events),
                self._marker_rows(anchors, boundaries),
                *state_dfs,
            ]
        )
        order_by = (
            [events.time, _MARKER, _TIEBREAKER]
            if _TIEBREAKER in df.columns
            else [events.time, _MARKER]
        )
        return Sweep.over(
            df, [events.key, *self._by], order_by, hot=hot_keys, splitter=_SALT
        )

    def _name_of(self, agg: WindowAggregate) -> str:
        return self._fold_names.setdefault(agg, f"_fold_{len(self._fold_names)}")

    def _reading(self, agg_name: str, boundary: Boundary) -> str:
        new_name = f"_reading_{len(self._reading_names)}"
        return self._reading_names.setdefault((agg_name, boundary), new_name)

    def _one_row_per_anchor(
        self, markers: DataFrame, boundaries: Sequence[Boundary]
    ) -> DataFrame:
        pivot_exprs = [
            F.expr(
                f"max(if({BOUNDARY} = {boundaries.index(boundary)}, {agg_name}, NULL)) AS {name}"
            )
            for (agg_name, boundary), name in self._reading_names.items()
        ]
        # Grouping by the sweep's keys as well lets Spark reuse its partitioning.
        grouped = markers.groupBy(self._events.key, *self._by, ANCHOR).agg(
            F.expr(f"count_if({BOUNDARY} = 0) AS _copies"), *pivot_exprs
        )
        return grouped.withColumn("_copies", F.expr("explode(sequence(1, _copies))"))

    def _event_rows(self, events: Timeline) -> DataFrame:
        tiebreakers = {} if self._tie_order is None else {_TIEBREAKER: self._tie_order}
        return events.rows.withColumns(
            {_MARKER: F.lit(0), _SALT: _salt_column(events), **tiebreakers}
        )

    def _state_rows(self, name: str, log: Timeline) -> DataFrame:
        tiebreakers = [F.bitwise_not(log.seq).alias(_TIEBREAKER)] if log.seq else []
        return log.rows.select(
            F.col(log.key).alias(self._events.key),
            F.col(log.time).alias(self._events.time),
            log.payload().alias(name),
            *tiebreakers,
        )

    def _marker_rows(
        self, anchors: Timeline, boundaries: Sequence[Boundary]
    ) -> DataFrame:
        """Explode anchors into markers, using one constant array to keep generated code small."""
        base_cols = list(
            dict.fromkeys(boundary.column or anchors.time for boundary in boundaries)
        )
        boundary_literals = [
            f"({base_cols.index(boundary.column or anchors.time)}, {duration_sql(boundary.seconds)}, "
            f"{ordinal if boundary.inclusive else -ordinal})"
            for ordinal, boundary in enumerate(boundaries, start=1)
        ]
        df = anchors.rows
        if len(boundaries) > MANY_BOUNDARIES_THRESHOLD:
            df = df.repartition(shuffle_partitions(df.sparkSession))
        return df.select(
            F.col(anchors.key).alias(self._events.key),
            *self._by,
            F.expr(f"struct(*) AS {ANCHOR}"),
            _salt_column(anchors).alias(_SALT),
            F.array(*base_cols).alias("_bases"),
            F.expr(
                f"inline(array({', '.join(boundary_literals)})) AS (_base, _offset, {_MARKER})"
            ),
        ).withColumn(self._events.time, F.expr("_bases[_base] + _offset"))


def _restrict_to_events(
    aggregates: Mapping[str, WindowAggregate],
) -> dict[str, WindowAggregate]:
    return {
        name: replace(agg, value=F.when(is_event(), agg.value))
        for name, agg in aggregates.items()
    }


def _salt_column(timeline: Timeline) -> Column:
    return F.hash(timeline.seq) if timeline.seq else F.lit(0)
