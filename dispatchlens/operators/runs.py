"""Split each key's timeline into state intervals (gaps and islands) or sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import duration
from dispatchlens.operators.sweep import MaxBefore, Next, NextTime, Previous, SumAfter
from dispatchlens.operators.timeline import Timeline


def build_state_intervals(log: Timeline, state_col: str) -> Timeline:
    """Collapse consecutive rows with the same state into an interval starting at ``valid_from``.

    Rows with the same key and timestamp are deduplicated, keeping the lowest seq. Null is treated
    as a regular state. An interval ends at ``valid_to`` (exclusive), when ``next_state`` begins;
    both are null for a key's last interval. ``log_rows`` is the number of rows in the interval.
    """
    time = F.col(log.time)
    current_state = F.struct(state_col)
    remaining_rows = F.col("_later_rows") + 1
    state_changes = (
        log.placed()
        .sweep_instants()
        .fold(_previous=Previous(current_state), _later_rows=SumAfter(F.lit(1)))
        .where(~F.col("_previous").eqNullSafe(current_state))
        .fold(
            valid_to=NextTime(time),
            _next=Next(current_state),
            _rows_left_next=Next(remaining_rows),
        )
    )
    intervals = state_changes.rows.select(
        log.key,
        time.alias("valid_from"),
        "valid_to",
        state_col,
        F.col("_next")[state_col].alias("next_state"),
        (remaining_rows - F.coalesce("_rows_left_next", F.lit(0))).alias("log_rows"),
    )
    return log.derive(intervals, time="valid_from", seq=None)


def add_state_change_time(log: Timeline, state_col: str) -> Timeline:
    """Add ``changed_at``, the time of the latest state change at or before each row.

    Rows with the same key and timestamp are deduplicated, keeping the lowest seq.
    """
    current_state = F.struct(state_col)
    change_time = F.when(~F.col("_previous").eqNullSafe(current_state), F.col(log.time))
    sweep = (
        log.placed()
        .sweep_instants()
        .fold(_previous=Previous(current_state))
        .fold(_earlier_change=Previous(change_time))
    )
    changed_at = F.coalesce(change_time, "_earlier_change").alias("changed_at")
    return log.derive(
        sweep.rows.select(log.key, log.time, state_col, changed_at), seq=None
    )


def sessionize(
    log: Timeline, gap_seconds: float, *, end: str | None = None
) -> DataFrame:
    """Add ``session_start`` to each row. A gap longer than ``gap_seconds`` starts a new session.

    Rows are point events unless ``end`` names an end-time column. ``pause`` is the interval since
    the latest end time of the session's preceding rows, and is null for its first row.
    ``next_time`` is the time of the key's next row.
    """
    time = F.col(log.time)
    continues_session = F.coalesce(
        time <= F.col("_reached") + duration(gap_seconds), F.lit(False)
    )
    new_session_start = F.when(~continues_session, time)
    sweep = (
        log.placed()
        .sweep()
        .fold(_reached=MaxBefore(F.col(end or log.time)), next_time=NextTime(time))
        .fold(_started=Previous(new_session_start))
    )
    return sweep.rows.withColumns(
        {
            "session_start": F.coalesce(new_session_start, "_started"),
            "pause": F.when(continues_session, time - F.col("_reached")),
        }
    ).drop("_reached", "_started")
