"""Report column names that downstream consumers depend on."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from dispatchlens.domain import WITHOUT_ERR
from dispatchlens.functions.time import TimeWindow

# The report's column headers.
TOTAL_PREFIX = "tot_cnt_of_poll_evnt_"
CODE_PREFIX = "tot_cnt_of_poll_stat_code_evnt_"
POLL_BEFORE = "polling_event_creation_time_before_order"
POLL_AFTER = "polling_event_creation_time_after_order"
STATUS_TIME = "TIME_OF_MOST_RECENT_CON_STAT"
STATUS = "MOST_RECENT_CON_STAT"
NEAREST_HEADERS = (POLL_BEFORE, POLL_AFTER, STATUS_TIME, STATUS)

# The two breakdowns in column order, each mapped to the suffix that resolves header collisions.
BREAKDOWNS = {"status_code": "_x", "error_code": "_y"}


def total_column(window_name: str) -> str:
    """Return the header for a window's total poll count."""
    return TOTAL_PREFIX + window_name


class CodeColumn(NamedTuple):
    """A column that counts one window's polls with one status code or one error code."""

    breakdown: str
    window_name: str
    code: int | str

    @property
    def label(self) -> str:
        """The window and the code, like ``3minafter_200``."""
        return f"{self.window_name}_{self.code}"


def code_headers(columns: Sequence[CodeColumn]) -> list[str]:
    """Return the code column headers, adding suffixes where status and error codes collide."""
    names = [CODE_PREFIX + column.label for column in columns]
    name_counts = Counter(names)
    return [
        name + BREAKDOWNS[column.breakdown] if name_counts[name] > 1 else name
        for name, column in zip(names, columns)
    ]


@dataclass(frozen=True)
class DeclaredCodes:
    """The codes that get a column in every window. Other codes count only in the totals."""

    status_codes: Sequence[int | str] = (0, 200, 401, 500)
    error_codes: Sequence[str] = ("AUTH_ERROR", "SERVER_ERROR", "TIMEOUT", WITHOUT_ERR)

    def columns(self, windows: Sequence[TimeWindow]) -> list[CodeColumn]:
        """Return the code columns in report order."""
        return [
            CodeColumn(breakdown, window.name, code)
            for breakdown, codes in zip(
                BREAKDOWNS, (self.status_codes, self.error_codes)
            )
            for window in windows
            for code in codes
        ]


DEFAULT_CODES = DeclaredCodes()
