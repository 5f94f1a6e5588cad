"""Microsecond-precision timestamp arithmetic, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the
session time zone, which shifts timestamps in a daylight-saving gap. This module avoids all three.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = 1e-6
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

Side = Literal["before", "after"]


@dataclass(frozen=True)
class TimeWindow:
    """A named, inclusive range of offsets (event time minus anchor time) in seconds."""

    name: str
    start: float
    end: float

    @classmethod
    def covering(cls, windows: Sequence[TimeWindow]) -> TimeWindow:
        """Return the smallest window that contains all ``windows``."""
        return cls(
            "covering", min(w.start for w in windows), max(w.end for w in windows)
        )

    def holds(self, event_time: Column, anchor_time: Column) -> Column:
        """Return whether an event falls within its anchor's window; null if either time is null."""
        return event_time.between(
            anchor_time + duration(self.start), anchor_time + duration(self.end)
        )


def duration(seconds: float) -> Column:
    """Build an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(duration_sql(seconds))


def duration_sql(seconds: float) -> str:
    """Return the SQL interval literal for ``seconds``."""
    return f"INTERVAL '{seconds:.6f}' SECOND"


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a string such as ``2024-03-10 00:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def is_on_side(event_time: Column, anchor_time: Column, side: Side) -> Column:
    """Return whether an event is on the given ``side`` of its anchor (inclusive, unbounded)."""
    return {"before": event_time <= anchor_time, "after": event_time >= anchor_time}[
        side
    ]


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to decimal seconds, which can be summed without rounding error."""
    return interval.cast("decimal(18,6)")


def interval_to_units(interval: Column, unit: int = SECOND) -> Column:
    """Convert an interval to a signed fractional number of ``unit``."""
    seconds = interval_to_seconds(interval).cast("double")
    # Divide whole microseconds to avoid double rounding.
    return seconds if unit == SECOND else F.rint(seconds * 1e6) / (unit * 1e6)


def time_offset(event_time: Column, anchor_time: Column, unit: int = SECOND) -> Column:
    """Return event time minus anchor time as a signed fractional number of ``unit``."""
    return interval_to_units(event_time - anchor_time, unit)


def since_epoch(timestamp: Column) -> Column:
    """Return the interval since the epoch, which is much faster to subtract (no calendar logic)."""
    return timestamp - timestamp_literal("1970-01-01")


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the clock-aligned window of ``seconds`` that contains ``timestamp``.

    Uses a tumbling window: only one is allowed per projection, and null-timestamp rows are dropped.
    """
    return F.window(timestamp, f"{seconds} seconds")["start"]


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast("string")
    separator = F.lit(".")
    fraction = F.rpad(F.split_part(text, separator, F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), separator, fraction)


UNDATED = "undated"


def date_label(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, or return ``undated`` if it is null."""
    return F.coalesce(timestamp.cast("date").cast("string"), F.lit(UNDATED))
